"""Jobs over the feature topics.

The topics are given by the folder holding the stored message table; on a
cluster the same runs take Kafka options through :class:`Topics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens import config
from citelens.functions.columns import day_month_year
from citelens.operators import features as feat
from citelens.operators import scoring
from citelens.sources.messages import Topics, read_messages, write_messages
from citelens.sources.tables import read_table
from citelens.streaming import decode, publish, revisions, runs

FEATURE_MESSAGES = "feature_messages"
PAPER_FEATURES = "paper_features"
TOPIC_YEAR_PATTERN = r"^records-([0-9]{4})$"


def message_topics(folder: str) -> Topics:
    """The stored feature messages of a data folder as a topic source."""
    return Topics(path=f"{folder.rstrip('/')}/{FEATURE_MESSAGES}.parquet*")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, message_topics(folder))


def decode_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_messages(_messages(spark, folder))


def message_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode.message_rejects(_messages(spark, folder))


def latest_message_per_paper_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every paper, with the position of its message."""
    features = decode.decoded_with_time(_messages(spark, folder))
    latest = decode.latest_per_paper(features, ("topic", "partition", "offset", "timestamp", "citation_count"))
    return latest.select("id", "topic", "partition", "offset", "timestamp", "citation_count")


def drain_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every yearly record topic in one feature table, the year from the topic."""
    msgs = _messages(spark, folder).where(F.col("topic").rlike(TOPIC_YEAR_PATTERN))
    rows = decode.decode_messages(msgs)
    return rows.select(
        F.regexp_extract("topic", TOPIC_YEAR_PATTERN, 1).cast("int").alias("topic_year"),
        "partition", "offset", "id", "public_date", "co_authorship", "citation_count", "ref_count",
    )


def drain_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole topics from the earliest offset, no stored position; replaces the table."""
    area = config.lasting_area(spark, "drain_replay", folder)
    decode.raw_features(_messages(spark, folder)).write.mode("overwrite").parquet(f"{area}/features")
    return spark.read.parquet(f"{area}/features")


def drain_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental drain with a lasting checkpoint; latest version per paper."""
    area = config.lasting_area(spark, "drain_incremental", folder)
    runs.drain_features(spark, message_topics(folder), f"{area}/features", f"{area}/checkpoint")
    latest = runs.latest_stored_features(spark, f"{area}/features")
    return latest.select(*decode.TYPED_COLUMNS)


def stream_to_quarterly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the topics, keep the latest version per paper, total the scores.

    Decoded features are appended to a stored table, rejects under their reason;
    the totals are recomputed from the stored table after each run, since a
    new maximum changes every score.
    """
    area = config.lasting_area(spark, "stream_to_quarterly", folder)
    runs.drain_features(spark, message_topics(folder), f"{area}/features", f"{area}/checkpoint")
    latest = runs.latest_stored_features(spark, f"{area}/features")
    totals = scoring.quarterly_scores(scoring.calendar_parts(scoring.explode_classes(feat.score_papers(latest))))
    totals.write.mode("overwrite").parquet(f"{area}/totals")
    return spark.read.parquet(f"{area}/totals")


def impact_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Totals kept current month by month; the log of what each month's messages changed."""
    return revisions.revise_totals(spark, message_topics(folder), config.lasting_area(spark, "impact_revisions", folder))


def stream_class_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    area = config.lasting_area(spark, "stream_class_counts", folder)
    return runs.count_classes(spark, message_topics(folder), f"{area}/versions", f"{area}/checkpoint")


def approx_distinct_papers_job(spark: SparkSession, folder: str) -> DataFrame:
    area = config.work_area(spark, "approx_distinct_papers")
    return runs.approx_papers_per_topic(spark, message_topics(folder), f"{area}/estimate", f"{area}/checkpoint")


def tail_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the topics on a processing-time trigger until all present messages are out."""
    area = config.work_area(spark, "tail_messages")
    query = runs.tail_messages(spark, message_topics(folder), f"{area}/text", f"{area}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema("topic string, partition int, offset long, timestamp timestamp, text string").parquet(
        f"{area}/text")


def union_feature_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered and streamed features, one row per paper; the streamed version wins."""
    files = feat.clean_features(read_table(spark, folder, PAPER_FEATURES)).select(
        *decode.TYPED_COLUMNS, F.lit("file").alias("origin"), F.lit(0).alias("_rank"))
    streamed = decode.latest_per_paper(decode.decoded_with_time(_messages(spark, folder), day_month_year)).select(
        *decode.TYPED_COLUMNS, F.lit("stream").alias("origin"), F.lit(1).alias("_rank"))
    cols = ["origin", *decode.TYPED_COLUMNS[1:]]
    both = files.unionByName(streamed)
    best = both.groupBy("id").agg(F.max_by(F.struct(*cols), "_rank").alias("_best"))
    return best.select("id", "_best.*")


def publish_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Record papers published one message each on their year's topic."""
    area = config.work_area(spark, "publish_records")
    write_messages(publish.record_messages(read_table(spark, folder, PAPER_FEATURES)), f"{area}/messages")
    return spark.read.parquet(f"{area}/messages").select("topic", F.col("value").cast("string").alias("value"))


def publish_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Article papers published as array messages of at most 500 papers."""
    area = config.work_area(spark, "publish_batches")
    write_messages(publish.article_batches(read_table(spark, folder, PAPER_FEATURES)), f"{area}/messages")
    return spark.read.parquet(f"{area}/messages").select("topic", F.col("value").cast("string").alias("value"))
