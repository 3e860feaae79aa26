"""Publishing delivered papers as feature messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens.functions.columns import class_list, digits_int
from citelens.operators.features import dedup_papers

# Largest number of papers in one array message.
BATCH_LIMIT = 500
RECORD_FILE_PATTERN = r"^features_records_([0-9]+)\.csv$"
ARTICLE_FILE_PREFIX = "features_articles_"


def _feature_json(class_value: Column) -> Column:
    obj = F.struct(
        F.col("id").alias("id"),
        F.col("publicDate").alias("publicDate"),
        F.col("source").try_cast("double").alias("source"),
        digits_int("coAuthorship").alias("coAuthorship"),
        digits_int("citationCount").alias("citationCount"),
        digits_int("refCount").alias("refCount"),
        class_value.alias("Class"),
    )
    return F.to_json(obj, {"ignoreNullFields": "false"})


def record_messages(features: DataFrame) -> DataFrame:
    """One JSON message per record paper on ``records-YEAR`` of its file."""
    year = F.regexp_extract("source_file", RECORD_FILE_PATTERN, 1)
    papers = dedup_papers(features.where(F.col("source_file").rlike(RECORD_FILE_PATTERN)))
    return papers.select(F.concat(F.lit("records-"), year).alias("topic"), _feature_json(class_list("Class")).alias("value"))


def article_batches(features: DataFrame, topic: str = "articles", limit: int = BATCH_LIMIT) -> DataFrame:
    """Article papers as JSON array messages of at most ``limit`` papers each.

    Papers are chunked by their position inside each partition, so every
    array is built from one partition's consecutive rows and no group can
    exceed the limit.
    """
    papers = dedup_papers(features.where(F.col("source_file").startswith(ARTICLE_FILE_PREFIX)))
    # In id order, so that a repeated task numbers its rows alike.
    objects = papers.sortWithinPartitions("id").select(_feature_json(F.col("Class")).alias("obj"))
    part = F.spark_partition_id()
    index = F.monotonically_increasing_id() - (part.cast("long") * (1 << 33))
    chunked = objects.select("obj", part.alias("_part"), F.floor(index / limit).alias("_chunk"))
    grouped = chunked.groupBy("_part", "_chunk").agg(F.collect_list("obj").alias("_objs"))
    return grouped.select(F.lit(topic).alias("topic"),
                          F.concat(F.lit("["), F.array_join("_objs", ","), F.lit("]")).alias("value"))
