"""Consecutive ids in a global order, without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens import config


def consecutive_ranks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``rank`` = 1, 2, ... following ``order`` (which must be a total order).

    The rows are range-partitioned and sorted, then each row's position is
    its partition's starting offset plus its index inside the partition.
    Only the per-partition counts (one row per partition) meet in a single
    task.  The sorted, tagged rows are checkpointed first, so a retried task
    cannot shift positions between the two uses.
    """
    config.checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = tagged.join(F.broadcast(starts.select("_part", "_first", "_start")), "_part")
    rank = F.col("_start") + (F.col("_mid") - F.col("_first")) + 1
    return ranked.withColumn("rank", rank).drop("_part", "_mid", "_first", "_start")


def prefixed_ids(ranked: DataFrame, offset: DataFrame, prefix: str = "N", width: int = 4,
                 offset_col: str = "max_id") -> DataFrame:
    """``id`` = prefix + (offset + rank), zero-padded to at least ``width`` digits.

    ``offset`` is a one-row DataFrame holding the highest number in use,
    read as a scalar subquery.
    """
    number = offset.select(offset_col).scalar() + F.col("rank")
    return ranked.withColumn("id", F.format_string(f"{prefix}%0{width}d", number))
