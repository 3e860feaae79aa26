"""Groups of nearly equal vectors by a subspace pigeonhole join.

Two unit vectors of cosine c are sqrt(2 - 2c) apart.  After a fixed rotation
the coordinates are split into blocks; if the squared distance keeps to its
budget over all blocks, it keeps to the blocks' share in at least one.  So
each block is joined on its own: vectors are laid into strips along one of
its coordinates, and each strip is divided further along the coordinates that
spread most, every part meeting only what lies within reach of it.  Pairs
within a block's share are checked exactly, and counted in the first block
that brings them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.components import connected_components, local_roots
from citelens.llm.stored import stored
from citelens.llm.vector_search import matrix

# Fewer, longer blocks hold fewer unrelated pairs within their share, and are shuffled less often.
BLOCKS = 4
# Vectors of a strip compared in one task; larger strips are cut into parts that meet pair by pair.
PART_VECTORS = 4096
# Rows compared at once; more are divided, if that leaves out a tenth of the comparisons at least.
ROWS_AT_ONCE = 512
LEAST_ROWS = 32
WAYS = 4
PAIRS_AT_ONCE = 1 << 16


def rotated(units: np.ndarray) -> np.ndarray:
    """Coordinates after fixed sign changes and a Walsh-Hadamard transform.

    Works element by element, so a vector gives the same numbers in any
    batch.  The width must be a power of two.
    """
    n = units.shape[1]
    out = units * np.random.default_rng(5).choice([-1.0, 1.0], n)
    span = 1
    while span < n:
        pairs = out.reshape(len(out), -1, 2, span)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), n)
        span *= 2
    return out / np.sqrt(n)


def within_reach(points: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, others) of ``points``: each row comes once, with all others that may lie within ``reach`` of it."""
    everything = np.arange(len(points))
    todo = [(everything, everything)]
    while todo:
        rows, others = todo.pop()
        if len(rows) > LEAST_ROWS:
            own = points[rows]
            axis = int(np.argmax(own.std(axis=0)))
            order = np.argsort(own[:, axis], kind="stable")
            x, y = own[order, axis], points[others, axis]
            parts = [(rows[order[k]], others[(y >= x[k[0]] - reach) & (y <= x[k[-1]] + reach)])
                     for k in np.array_split(np.arange(len(rows)), WAYS)]
            if sum(len(r) * len(o) for r, o in parts) <= 0.9 * len(rows) * len(others):
                todo += parts
                continue
        for k in range(0, len(rows), ROWS_AT_ONCE):
            yield rows[k:k + ROWS_AT_ONCE], others


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links and groups of ``vectors`` (vec_id, embedding, label): one row per vector.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  Returns vec_id, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest vec_id reachable,
    itself included) and ``kept`` (whether that is its own).  Null labels and
    vectors that are null, zero or hold a null or non-finite number link with
    nothing; shorter vectors count as padded with zeros.  Equal vectors are
    compared once and counted as often as they occur.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.coalesce(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    distinct = stored(vectors.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    size = max(1, distinct.agg(F.max(F.size("embedding"))).first()[0] or 1)
    width = 1 << (size - 1).bit_length()
    blocks = min(BLOCKS, width)
    share = (2 - 2 * cosine) / blocks * (1 + 1e-9)
    reach = share ** 0.5

    def strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(pa.chunked_array([batch["embedding"]]), width)
            units = rotated(_unit(values)[0])
            for block in range(blocks):
                x = units[:, block * width // blocks]
                home = np.floor(x / (2 * reach)).astype(np.int32)
                near = np.flatnonzero(x - home * 2 * reach <= reach * (1 + 1e-9))
                for rows, strip, guest in ((np.arange(len(x)), home, False), (near, home[near] - 1, True)):
                    yield pa.RecordBatch.from_arrays([
                        batch["label_key"].take(pa.array(rows)), pa.array(np.full(len(rows), block, np.int32)), pa.array(strip),
                        pa.array(np.full(len(rows), guest)), batch["first_id"].take(pa.array(rows)),
                        batch["copies"].take(pa.array(rows)), pa.array([values[r].tobytes() for r in rows], pa.binary())],
                        names=["label_key", "block", "strip", "guest", "first_id", "copies", "vector"])

    laid = distinct.select(F.col("label").cast("string").alias("label_key"), "first_id", "copies", "embedding").mapInArrow(
        strips, "label_key string, block int, strip int, guest boolean, first_id long, copies long, vector binary")
    place = ["label_key", "block", "strip"]
    sizes = laid.groupBy(place).agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("first_id"), F.col("parts")).cast("int")
    meeting = laid.join(sizes, place).withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"i": F.least("part", "other"), "j": F.greatest("part", "other")})

    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        block = key[1].as_py()
        values = np.frombuffer(b"".join(group["vector"].to_pylist()), float).reshape(len(group), width)
        units, lengths = _unit(values)
        turned = rotated(units)
        own = turned.reshape(len(turned), blocks, -1)[:, block]
        squares = (own * own).sum(axis=1)
        guest, part = group["guest"].to_numpy(), group["part"].to_numpy()
        copies = group["copies"].to_numpy()
        within = key[3].as_py() == key[4].as_py()
        links, left, right = np.zeros(len(group), np.int64), [], []
        for some, others in within_reach(own, reach * (1 + 1e-6)):
            apart = squares[some, None] + squares[None, others] - 2 * own[some] @ own[others].T
            i, j = np.nonzero(apart <= share + 1e-9)
            i, j = some[i], others[j]
            ok = (i < j) & ~(guest[i] & guest[j])
            if not within:
                ok &= part[i] != part[j]
            i, j = i[ok], j[ok]
            for k in range(0, len(i), PAIRS_AT_ONCE):
                x, y = i[k:k + PAIRS_AT_ONCE], j[k:k + PAIRS_AT_ONCE]
                linked = (values[x] * values[y]).sum(axis=1) >= cosine * lengths[x] * lengths[y]
                x, y = x[linked], y[linked]
                by_block = ((turned[x] - turned[y]) ** 2).reshape(len(x), blocks, width // blocks).sum(axis=2) <= share
                first = by_block.argmax(axis=1) == block
                x, y = x[first], y[first]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                left.append(x)
                right.append(y)
        names = group["first_id"].to_numpy()
        found = np.flatnonzero(links)
        if not len(found):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        roots = local_roots(len(group), np.concatenate(left), np.concatenate(right))
        return pa.table({"a": names[found], "b": names[roots[found]], "n": links[found]})

    linked = stored(meeting.drop("parts", "other").groupBy(*place, "i", "j").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    groups = connected_components(linked.select("a", "b"))
    counts = linked.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    classes = (distinct.withColumnRenamed("first_id", "node").join(counts, "node", "left").join(groups, "node", "left")
               .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    on = [vectors.label == classes.label, vectors.embedding == classes.embedding]
    component = F.coalesce(classes.component_id, vectors.vec_id)
    return vectors.join(classes, on, "left").select(
        vectors.vec_id, F.coalesce(classes.n_links, F.lit(0)).alias("n_links"), component.alias("component_id"),
        (vectors.vec_id == component).alias("kept"))


def _unit(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Scaled first, so that neither tiny nor huge vectors lose their length.
    top = np.abs(values).max(axis=1, keepdims=True)
    lengths = np.sqrt(((values / top) ** 2).sum(axis=1)) * top[:, 0]
    return values / top / (lengths / top[:, 0])[:, None], lengths
