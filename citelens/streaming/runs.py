"""Structured Streaming runs over the feature topics.

Every run keeps its consumed positions in a lasting checkpoint folder, so
a restarted run reads only messages it has not processed.  Micro-batches
are written idempotently (one folder per batch id, replaced on replay), so
a batch retried after a lost executor or driver never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.sources.messages import Topics, stream_messages
from citelens.sources.tables import read_stored
from citelens.streaming import decode


def run_stream(query_builder, checkpoint: str, trigger: dict) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


FEATURE_TABLE_SCHEMA = ("topic string, partition int, offset long, timestamp timestamp, pos int, id string, "
                        "public_date date, source double, co_authorship int, citation_count int, ref_count int, "
                        "classes array<string>, batch_id long, status string")


def drain_features(spark: SparkSession, topics: Topics, table: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append the decoded features of all unread messages to ``table``, partitioned by status.

    Messages without a feature are kept there too, with their reason as status.
    The default trigger processes everything available and stops.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        decode.checked_features(batch).write.mode("overwrite").partitionBy("status").parquet(f"{table}/batch_id={batch_id}")

    builder = stream_messages(spark, topics).writeStream.foreachBatch(sink)
    run_stream(builder, checkpoint, trigger or {"availableNow": True})


def stored_features(spark: SparkSession, table: str) -> DataFrame:
    return read_stored(spark, table, FEATURE_TABLE_SCHEMA).where(F.col("status") == "ok").drop("status")


def latest_stored_features(spark: SparkSession, table: str) -> DataFrame:
    """One row per paper of the stored feature table, the latest message winning."""
    return decode.latest_per_paper(stored_features(spark, table))


def count_classes(spark: SparkSession, topics: Topics, versions: str, checkpoint: str,
                  trigger: dict | None = None) -> DataFrame:
    """Running count of distinct papers per class, each paper in its latest classes.

    The latest version of every paper (position of its newest message and
    its classes) is running state of a streaming aggregation in the state
    store.  Each trigger writes only the papers whose version changed to
    ``versions`` (one folder per batch, replaced on replay); the counts are
    an aggregate over the newest stored version of each paper.  Everything
    runs in the JVM, and the aggregation is combined map-side, so a paper
    sent very often is reduced before the shuffle.
    """
    items = decode.decoded_with_time(stream_messages(spark, topics)).where(F.col("id").isNotNull())
    order = F.struct("timestamp", "partition", "offset", "pos")
    latest = items.groupBy("id").agg(
        F.max(order).alias("version"),
        F.max_by(F.array_distinct("classes"), order).alias("classes"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{versions}/batch_id={batch_id}")

    run_stream(latest.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger or {"availableNow": True})
    return class_counts_of_versions(spark, versions)


VERSION_SCHEMA = ("id string, version struct<timestamp: timestamp, partition: int, offset: bigint, pos: int>, "
                  "classes array<string>, batch_id bigint")


def class_counts_of_versions(spark: SparkSession, versions: str) -> DataFrame:
    """Distinct papers per class over the newest stored version of each paper."""
    stored = read_stored(spark, versions, VERSION_SCHEMA)
    newest = stored.groupBy("id").agg(F.max_by("classes", "version").alias("classes"))
    return (newest.select(F.explode("classes").alias("class_code"))
            .groupBy("class_code").agg(F.count(F.lit(1)).alias("paper_count")))


# Log2 of the sketch width: relative standard error about 1.04 / 2**(k/2), 0.4% at 16.
PAPER_SKETCH_LG_K = 16


def approx_papers_per_topic(spark: SparkSession, topics: Topics, table: str, checkpoint: str,
                            lg_k: int = PAPER_SKETCH_LG_K, trigger: dict | None = None) -> DataFrame:
    """Continuously maintained estimate of distinct papers per topic.

    The state is one mergeable HyperLogLog sketch per topic (a single binary
    buffer), so it stays small however many messages arrive; each trigger
    rewrites the small result table of sketches and estimates.
    """
    items = decode.feature_items(stream_messages(spark, topics))
    ids = items.select("topic", F.expr(decode.V.text("o", "id", default=None)).alias("id"))
    sketches = ids.groupBy("topic").agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("topic", "sketch", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_papers")) \
            .write.mode("overwrite").parquet(table)

    run_stream(sketches.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, trigger or {"availableNow": True})
    estimates = read_stored(spark, table, "topic string, sketch binary, distinct_papers double")
    return estimates.select("topic", "distinct_papers")


def tail_messages(spark: SparkSession, topics: Topics, out: str, checkpoint: str,
                  interval: str = "2 seconds"):
    """Start following the topics without end, writing every message's text.

    Returns the running query; the text is the value decoded as UTF-8 with
    invalid bytes replaced.  Nothing is parsed or dropped.
    """
    rows = stream_messages(spark, topics).select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.col("value").isNotNull(), F.make_valid_utf8(F.col("value").cast("string"))).alias("text"),
    )
    return (rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
