"""Feature topics: a Kafka cluster or stored message files of the same shape.

Every message row is ``topic, partition, offset, timestamp, value``, the
shape Spark's Kafka source produces, so all decoding and state logic is
written once over that shape.  Only :class:`Topics` knows where messages
come from; the Kafka connector is used when Kafka options are given.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp", "value")
MESSAGE_SCHEMA = "topic string, partition int, offset long, timestamp timestamp, value binary"


@dataclass(frozen=True)
class Topics:
    """Where feature messages are read from.

    ``path`` names stored message files (Parquet with the message columns;
    a folder or a glob); ``kafka`` holds Kafka source options such as
    ``kafka.bootstrap.servers`` and ``subscribe`` / ``subscribePattern``.
    """

    path: str | None = None
    kafka: dict[str, str] = field(default_factory=dict)
    max_per_trigger: int | None = None

    def __post_init__(self):
        if (self.path is None) == (not self.kafka):
            raise ValueError("give exactly one of path or kafka options")


def _shape(df: DataFrame) -> DataFrame:
    return df.select(*MESSAGE_COLUMNS)


def read_messages(spark: SparkSession, topics: Topics) -> DataFrame:
    """Every message currently stored, from the earliest offset (batch)."""
    if topics.kafka:
        reader = (spark.read.format("kafka").options(**topics.kafka)
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest"))
        return _shape(reader.load())
    return _shape(spark.read.schema(MESSAGE_SCHEMA).parquet(topics.path))


def stream_messages(spark: SparkSession, topics: Topics) -> DataFrame:
    """An unbounded stream of the messages, starting at the earliest offset.

    Positions already consumed are kept by the query's checkpoint, so a
    restarted query reads only new messages.
    """
    if topics.kafka:
        reader = spark.readStream.format("kafka").options(**topics.kafka).option("startingOffsets", "earliest")
        if topics.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", topics.max_per_trigger)
        return _shape(reader.load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if topics.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topics.max_per_trigger)
    return _shape(reader.parquet(topics.path))


def write_messages(messages: DataFrame, target: str | dict[str, str]) -> None:
    """Publish ``topic, value`` rows: to Kafka for options, else append to files."""
    out = messages.select("topic", F.col("value").cast("binary").alias("value"))
    if isinstance(target, dict):
        out.write.format("kafka").options(**target).save()
    else:
        out.write.mode("append").parquet(target)
