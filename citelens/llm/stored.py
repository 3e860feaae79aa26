"""Intermediate tables in the cluster's shared folder, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens import config


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps don't recompute it, and lost executors don't matter."""
    path = config.work_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``."""
    share = rows / max(rows, df.count())
    return df.where(F.pmod(F.xxhash64(F.lit(3), key), F.lit(1 << 30)) < int(share * (1 << 30)))
