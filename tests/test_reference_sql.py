"""Record listing, listing work tables and message queries against their reference SQL."""

import pytest

from citelens.operators import articles, articles_sql, records_sql
from citelens.sources import archives
from citelens.sources.messages import Topics
from citelens.streaming import decode, messages_sql, runs
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_listing_and_messages(spark, data_root, sf, scratch):
    folder = f"{data_root}/{sf}"
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet")

    cases = [
        (archives.scan_record_files(read("record_files")), records_sql.USABLE_RECORD_FILES_SQL),
        (articles.subject_classes(read("page_fetches"), spark), articles_sql.SUBJECT_CLASS_SQL),
        (articles.pending_listings(read("page_fetches"), articles.listing_requests(spark)),
         articles_sql.PENDING_LISTINGS_SQL),
        (decode.message_rejects(read("feature_messages")), messages_sql.MESSAGE_REJECTS_SQL),
        (decode.decode_messages(read("feature_messages")), messages_sql.DECODED_MESSAGES_SQL),
        (runs.count_classes(spark, Topics(path=f"{folder}/feature_messages.parquet*"), f"{scratch}/v",
                            f"{scratch}/ck"), messages_sql.STREAM_CLASS_COUNTS_SQL),
    ]
    for df, sql in cases:
        assert_same_rows(df.collect(), duckdb_rows(folder, sql))


def test_stream_and_publish_queries(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from citelens.operators import features as feat
    from citelens.operators import scoring
    from citelens.streaming import publish, publish_sql

    folder = f"{data_root}/sf0.01"
    messages = spark.read.parquet(f"{folder}/feature_messages.parquet")
    papers = spark.read.parquet(f"{folder}/paper_features.parquet")
    topics = Topics(path=f"{folder}/feature_messages.parquet*")
    runs.drain_features(spark, topics, f"{scratch}/features", f"{scratch}/ck")
    latest = runs.latest_stored_features(spark, f"{scratch}/features")
    stamped = decode.latest_per_paper(decode.decoded_with_time(messages),
                                      ("topic", "partition", "offset", "timestamp", "citation_count"))
    records = messages.where(F.col("topic").rlike(r"^records-[0-9]{4}$"))
    cases = [
        (decode.raw_features(messages), messages_sql.REPLAYED_FEATURES_SQL),
        (latest.select(*decode.TYPED_COLUMNS), messages_sql.LATEST_FEATURES_SQL),
        (scoring.quarterly_scores(scoring.calendar_parts(scoring.explode_classes(feat.score_papers(latest)))),
         messages_sql.STREAMED_QUARTERLY_SQL),
        (stamped.select("id", "topic", "partition", "offset", "timestamp", "citation_count"),
         messages_sql.LATEST_MESSAGE_PER_PAPER_SQL),
        (decode.decode_messages(records).select(
            F.substring("topic", 9, 4).cast("int").alias("topic_year"), "partition", "offset", "id", "public_date",
            "co_authorship", "citation_count", "ref_count"), messages_sql.RECORD_TOPICS_SQL),
        (publish.record_messages(papers), publish_sql.RECORD_MESSAGES_SQL),
    ]
    for df, sql in cases:
        assert_same_rows(df.collect(), duckdb_rows(folder, sql))
