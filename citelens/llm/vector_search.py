"""Exact nearest vectors by inner product, found with distributed histograms.

All scores are computed block against block.  Instead of sorting them, each
pass counts them in a histogram per query: the first spans every possible
score, the next only the bar that holds the k-th best one, until that score
is known exactly.  A last pass returns what reaches it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelens.llm.stored import stored

# Bars per histogram, and vectors and queries per block.
BARS = 4096
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 32768
QUERIES_AT_ONCE = 128
# Sums of products below this are exact in double precision.
EXACT = 2.0 ** 53


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with ``vector`` = floor(scale * x) in doubles.

    Rows whose id or vector is null, or whose vector holds a null, an
    infinity or no number, are left out.
    """
    x = F.transform("embedding", lambda v: F.floor(F.lit(float(scale)) * v.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"), x.alias("vector"))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column; shorter ones end in zeros."""
    values = column.combine_chunks()
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], values.type)
    sizes = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers as 64-bit integers, exact while they fit."""
    top = max(np.abs(queries).max(initial=0), 1) * max(np.abs(vectors).max(initial=0), 1) * queries.shape[1]
    if top < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def top_scores(vectors: DataFrame, is_query: F.Column, k: int = 10) -> DataFrame:
    """The ``k`` highest scores of every query: query_id, rank, vec_id, score.

    ``vectors`` comes from ``integer_vectors``; ``is_query`` selects the
    queries among its rows.  Rows with the query's own id are no candidates,
    ties go to the smaller id, and a query with fewer than ``k`` candidates
    gets them all.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, width, longest = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(norm)).first()
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    vector_blocks = max(1, -(-count // BLOCK_VECTORS))
    width, longest = max(width or 0, 1), longest or 0.0

    # Every block of vectors meets every block of queries, each pair under its own key.
    candidates = vectors.select(
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(vector_blocks)).alias("vb"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("qb"), "vec_id", "vector")

    def meet(bounds: DataFrame, work, schema: str) -> DataFrame:
        asked = queries.withColumnRenamed("vec_id", "query_id").join(bounds, "query_id")
        asked = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(vector_blocks - 1).cast("long"))).alias("vb"),
                             F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("qb"),
                             "query_id", "vector", "low", "step")
        return candidates.groupBy("vb", "qb").cogroup(asked.groupBy("vb", "qb")).applyInArrow(work, schema)

    def scores(found: pa.Table, asked: pa.Table):
        """Slices of the queries with their scores and what is a candidate."""
        ids, all_vectors = found["vec_id"].to_numpy(), matrix(found["vector"], width)
        names, all_queries = asked["query_id"].to_numpy(), matrix(asked["vector"], width)
        limits = [asked[c].to_numpy() for c in ("low", "step")]
        for a in range(0, len(names) if len(ids) else 0, QUERIES_AT_ONCE):
            part = slice(a, a + QUERIES_AT_ONCE)
            yield (names[part], *[x[part] for x in limits], ids, products(all_queries[part], all_vectors),
                   names[part, None] != ids[None, :])

    def histogram(found: pa.Table, asked: pa.Table) -> pa.Table:
        rows = [[np.zeros(0, np.int64)] * 3]
        for names, low, step, _, score, other in scores(found, asked):
            bar = (score - low[:, None]) // step[:, None]
            inside = other & (bar >= 0) & (bar < BARS)
            flat = (np.arange(len(names))[:, None] * BARS + bar)[inside]
            counts = np.bincount(flat, minlength=len(names) * BARS).reshape(len(names), BARS)
            # Bars below this block's own k-th score can't hold the k-th of all.
            higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            q, b = np.nonzero((counts > 0) & (higher < k))
            rows.append([names[q], b, counts[q, b]])
        return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*rows)], names=["query_id", "bar", "n"])

    def reaching(found: pa.Table, asked: pa.Table) -> pa.Table:
        rows = [[np.zeros(0, np.int64)] * 3]
        for names, low, _, ids, score, other in scores(found, asked):
            for q in range(len(names)):
                best = np.flatnonzero(other[q] & (score[q] >= low[q]))
                best = best[np.lexsort((ids[best], -score[q][best]))[:k]]
                rows.append([np.full(len(best), names[q]), ids[best], score[q][best]])
        return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*rows)], names=["query_id", "vec_id", "score"])

    # By Cauchy and Schwarz no score lies outside +-reach; the step shrinks to 1.
    reach = F.least(F.ceil(norm * F.lit(longest * 1.000001)) + 1, F.lit(2 ** 62)).cast("long")
    step, steps = 1, [1]
    while step * BARS < min(2 * (longest * longest * 1.000001 + 2), 2.0 ** 62):
        step *= BARS
        steps.insert(0, step)
    bounds = queries.select(
        F.col("vec_id").alias("query_id"), (-reach).alias("low"), F.lit(0).cast("long").alias("above"))
    from_top = Window.partitionBy("query_id").orderBy(F.desc("bar")).rowsBetween(Window.unboundedPreceding, 0)
    for step in steps:
        bars = meet(bounds.withColumn("step", F.lit(step).cast("long")), histogram, "query_id long, bar long, n long")
        bars = bars.groupBy("query_id", "bar").agg(F.sum("n").alias("n")).withColumn("down_to", F.sum("n").over(from_top))
        # The highest bar with k scores down to it; without one there are fewer than k, and all count.
        reached = bounds.join(bars, "query_id", "left").groupBy("query_id", "low", "above").agg(
            F.max(F.when(F.col("above") + F.col("down_to") >= k, F.struct("bar", "n", "down_to"))).alias("at"))
        bounds = stored(reached.select(
            "query_id", (F.col("low") + F.coalesce(F.col("at.bar"), F.lit(0)) * step).alias("low"),
            (F.col("above") + F.coalesce(F.col("at.down_to") - F.col("at.n"), F.lit(0))).alias("above")), "score-bounds")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = meet(bounds.withColumn("step", F.lit(1).cast("long")), reaching, "query_id long, vec_id long, score long")
    return (hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
