"""Uniform random order of a table too large for memory, dealt into equal shards.

Pass one scatters records by a seeded hash into buckets that fit in a task's
memory; pass two puts each bucket into random order (Fisher-Yates) and writes
it behind the buckets before it.  Every record's place is decided by the seed
and the data alone, so a repeated task writes the same rows.  Only equal
records too many for a bucket are told apart by their place in a stored copy.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelens.llm.stored import stored

BUCKET_BYTES = 32 << 20
# Hashes of records with very many copies are sent to all tasks up to this number.
BROADCAST_ROWS = 1_000_000


def text_size() -> F.Column:
    """Bytes a record takes: those of its UTF-8 text and one more."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shuffle_into_shards(records: DataFrame, shards: int = 16, seed: int = 17, key: str = "doc_id",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` (``key``, text and any other columns) with ``shard`` and ``slot``.

    Shard sizes differ by one row at most, and ``slot`` numbers the rows of a
    shard from 0 in their random order.  Rows may share a ``key`` or have
    none.  The driver gets one number per bucket, 8 bytes for ``bucket_bytes``
    of text.  Existing columns ``shard`` and ``slot`` are replaced, all others stay.
    """
    records = records.drop("shard", "slot")
    schema = T.StructType([*records.schema.fields, T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])
    tie = F.xxhash64(*[F.col(f.name) for f in records.schema.fields if not isinstance(f.dataType, T.MapType)])
    # Row numbers are written down: a repeated task must not deal them anew.
    records = stored(records.select(F.struct("*").alias("record"), F.col(key).alias("key"), text_size().alias("size"), tie.alias("tie"),
                                    F.monotonically_increasing_id().alias("row")), "records")
    many = records.groupBy("tie").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).where(
        (F.col("rows") > 1) & (F.col("bytes") > bucket_bytes // 4))
    many = stored(many.select("tie", F.lit(True).alias("many")), "equal-records")
    records = records.join(F.broadcast(many) if many.count() <= BROADCAST_ROWS else many, "tie", "left")
    rows, size = records.agg(F.count(F.lit(1)), F.sum("size")).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key", "tie", F.when(F.col("many"), F.col("row"))), F.lit(buckets)).cast("int")
    counts = dict(records.groupBy(bucket.alias("b")).count().collect())
    starts = np.array([0, *accumulate(counts.get(b, 0) for b in range(buckets))], np.int64)
    # First place of each shard in the order of all records.
    firsts = np.array([s * rows // shards for s in range(shards)], np.int64)

    def order(bucket: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        number = bucket[0].as_py()
        # A defined order first: arrival differs from run to run.
        sorted_rows = pc.sort_indices(group.select(["key", "tie", "row"]), [(c, "ascending") for c in ("key", "tie", "row")])
        mixed = np.random.default_rng([seed, number]).permutation(len(group))
        place = starts[number] + np.arange(len(group))
        shard = np.searchsorted(firsts, place, side="right") - 1
        columns = pa.Table.from_struct_array(group["record"].take(sorted_rows.take(pa.array(mixed))))
        return (columns.append_column("shard", pa.array(shard, pa.int32()))
                .append_column("slot", pa.array(place - firsts[shard], pa.int64())))

    return records.withColumn("bucket", bucket).drop("many", "size").groupBy("bucket").applyInArrow(order, schema)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shuffled records to one folder per shard, in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
