"""Draw the documents that look most like a target collection.

Importance resampling: every hash bucket of words has a gain, the logarithm of
its share in the target over its share in all documents.  A document's weight is the
mean gain of its words; seeded Gumbel noise on top makes the highest scores a
sample drawn in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelens.llm.stored import stored
from citelens.llm.word_features import bucket_counts, seeded_fraction, word_buckets
from citelens.operators.ids import consecutive_ranks


def bucket_gains(scanned: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, target over all documents.

    The driver gets one number per bucket and table, whatever their size.
    """
    sides = []
    for table in (scanned, target):
        counts = [0] * buckets
        for row in bucket_counts(table).collect():
            counts[row.bucket] = row.n
        sides.append((counts, sum(counts) + buckets))
    (seen, all_seen), (wanted, all_wanted) = sides
    return np.array([math.floor(1000 * math.log((t + 1) * all_seen / ((s + 1) * all_wanted)))
                     for s, t in zip(seen, wanted)], np.int64)


def weighted(scanned: DataFrame, key: str, gains: np.ndarray) -> DataFrame:
    """(``key``, n_words, n_features, weight): the floored mean gain of each row's buckets, 0 without any."""
    schema = T.StructType([scanned.schema[key], T.StructField("n_words", T.IntegerType()),
                           T.StructField("n_features", T.LongType()), T.StructField("weight", T.LongType())])

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy(zero_copy_only=False)])])
            sizes = np.diff(ends)
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(sizes, 1)
            yield pa.record_batch([batch.column(key), batch.column("n_words"), pa.array(sizes, pa.int64()),
                                   pa.array(weights, pa.int64())], names=schema.names)

    return scanned.select(key, "n_words", "buckets").mapInArrow(weigh, schema)


def draw_like_target(docs: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = 10, least_words: int = 20,
                     longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(``key``, n_features, weight, score, rank) of every row of ``docs`` (``key``, text).

    Of the documents with ``least_words`` words or more, ``percent`` % are
    drawn, highest scores first; ``rank`` numbers them from 1 and is null for
    the rest.  Equal scores go to the smaller key.  Rows that share a key
    count one by one.  Null, empty and wordless texts weigh 0 and are never
    drawn.  An empty target makes every gain depend on ``docs`` alone; an
    empty ``docs`` gives no rows.  Other columns are not read.
    """
    scanned = stored(word_buckets(docs, key, longest, buckets), "word-buckets")
    gains = bucket_gains(scanned, word_buckets(target, None, longest, buckets), buckets)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(seeded_fraction(seed, key))))
    scored = weighted(scanned, key, gains).select(
        key, "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("_fit"))
    # Those that can be drawn come first, so their ranks are the first numbers.
    ranked = consecutive_ranks(scored, [F.desc("_fit"), F.desc("score"), key, "weight", "n_features"])
    drawn = scanned.where(F.col("n_words") >= least_words).count() * percent // 100
    return ranked.select(key, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
