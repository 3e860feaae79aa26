"""Groups of nearly equal texts by a chosen-path similarity join.

A text is its set of five-word shingles.  In each of several random trees a
document walks down from the root: at every node the path itself picks a hash
function (now and then a second one), and the document goes to the child
named by its shingle with the smallest hash value.  Similar sets choose the
same children most of the time, unrelated ones part at once.  Small nodes are
compared exhaustively; larger ones are branched further, and their members
are also compared with one of them, which connects most large families of
copies without comparing all their pairs.  Where a node stays large and its
members unconnected, they are compared block against block.  Links are
confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.components import connected_components, local_roots
from citelens.llm.stored import stored

WORDS = 5
HASHES = 64
TREES = 8
# Levels whose nodes are looked at: a larger node is replaced by those of the next level, or at the last compared whole.
LEVELS = (2, 4)
SMALL_NODE = 12
# Texts compared with one hub in a row.
HUB_TEXTS = 256
# Shingles in a block of texts; each text counts as so many more, which bounds their number.
BLOCK_SHINGLES = 1 << 20
TEXT_WEIGHT = 512
# Shingles of more texts than this are counted by matrix products, so many at a time.
FEW_TEXTS = 64
COLUMNS = 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _SEEDS[0, 0]
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit numbers of the distinct shingles of ``text``.

    Words are runs without ASCII white space, in ASCII lower case.  A text
    with fewer words is one shingle, one without any has none.  Two different
    shingles share a number with a chance of about 1 in 10^19.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    numbers = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(words, len(found))
    joined = numbers[:len(numbers) - n + 1].copy()
    for k in range(1, n):
        joined = mixed(joined) + numbers[k:len(numbers) - n + 1 + k]
    return np.unique(joined)


def minwise(items: np.ndarray) -> np.ndarray:
    """The item with the smallest value under each of ``HASHES`` functions."""
    best = np.full(HASHES, np.iinfo(np.uint64).max)
    chosen = np.zeros(HASHES, np.uint64)
    for k in range(0, len(items), 4096):
        part = items[k:k + 4096]
        values = (part[None, :] ^ _SEEDS[0][:, None]) * _SEEDS[1][:, None]
        values ^= values >> np.uint64(31)
        at = values.argmin(axis=1)
        low = values[np.arange(HASHES), at]
        chosen = np.where(low < best, part[at], chosen)
        best = np.minimum(low, best)
    return chosen


def tree_nodes(chosen: np.ndarray, similarity: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """(documents, nodes) at each of ``LEVELS``, over all trees; ``chosen`` has a row per document.

    A node passes on 1 / ``similarity`` children a document on average, so
    that a pair of that similarity is expected to meet at any depth.
    """
    size = np.uint64(HASHES)
    docs = np.tile(np.arange(len(chosen)), TREES)
    nodes = mixed(np.repeat(np.arange(1, TREES + 1).astype(np.uint64), len(chosen)))
    second = np.uint64((1 / similarity - 1) * (1 << 20))
    levels = []
    for level in range(1, max(LEVELS) + 1):
        pick = nodes % size
        again = ((nodes >> np.uint64(40)) & np.uint64((1 << 20) - 1)) < second
        other = (pick[again] + np.uint64(1) + (nodes[again] >> np.uint64(8)) % (size - np.uint64(1))) % size
        pick = np.concatenate([pick, other]).astype(np.int64)
        docs, nodes = np.concatenate([docs, docs[again]]), np.concatenate([nodes, nodes[again]])
        nodes = mixed(nodes * _ODD + mixed(chosen[docs, pick] + pick.astype(np.uint64)))
        if level in LEVELS:
            levels.append((docs, nodes))
    return levels


def profiles(docs: DataFrame, similarity: float) -> DataFrame:
    """doc_id, n_shingles, ``digest`` of the set and its tree nodes by level."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, chosen = [], [], np.zeros((batch.num_rows, HASHES), np.uint64)
            for row, text in enumerate(batch["text"]):
                items = shingles(text.as_py())
                counts.append(len(items))
                digests.append(xxhash.xxh3_128_digest(items.tobytes()))
                if len(items):
                    chosen[row] = minwise(items)
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary())]
            for owners, nodes in tree_nodes(chosen, similarity):
                order = np.argsort(owners, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=batch.num_rows))])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes[order].view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", *[f"nodes{v}" for v in LEVELS]])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        profile, "doc_id long, n_shingles long, digest binary, " + ", ".join(f"nodes{v} array<long>" for v in LEVELS))


def candidate_pairs(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (hub, other) of ``sets`` (id and nodes by level) that met in a tree, and (node, id) of crowded nodes.

    Hubs come first in one random order of all documents, so the members of
    a large family share few of them.  Crowded nodes are those still large at
    the last level, whose members have met their hub only.
    """
    rank = F.struct(F.xxhash64("id").alias("order"), F.col("id"))
    found, left = [], sets
    for level in LEVELS:
        nodes = left.select(rank.alias("doc"), F.explode(f"nodes{level}").alias("node"))
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("doc").alias("hub")).where("size > 1")
        members = stored(nodes.join(sizes, "node"), "tree-nodes")
        found.append(members.where("doc <> hub").select("hub", F.col("doc").alias("other")))
        small = members.where(F.col("size") <= SMALL_NODE).groupBy("node").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
        found.append(small.select(F.posexplode("docs").alias("at", "hub"), "docs")
                     .select("hub", F.explode(F.expr("slice(docs, at + 2, size(docs))")).alias("other")).where("hub <> other"))
        large = members.where(F.col("size") > SMALL_NODE).select("node", F.col("doc.id").alias("id")).distinct()
        left = sets.join(large, "id", "left_semi")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.select(F.col("hub.id").alias("hub"), F.col("other.id").alias("other")).distinct(), large


def confirmed_links(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (hub, other) whose sets share at least ``percent`` of their union, as (a, b).

    Every text travels once for each of its hubs; a hub with very many
    partners is copied to several tasks.
    """
    pairs = stored(pairs, "candidate-pairs")
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / HUB_TEXTS).alias("parts"))
    placed = pairs.join(parts, "hub").select("hub", F.pmod(F.xxhash64("other"), F.col("parts")).alias("part"),
                                             F.col("other").alias("doc_id"), F.lit(1).alias("role"))
    hubs = parts.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                        F.col("hub").alias("doc_id"), F.lit(0).alias("role"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    meeting = (hubs.union(placed).join(texts, "doc_id").repartition("hub", "part")
               .sortWithinPartitions("hub", "part", "role").select("hub", "role", "doc_id", "text"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            a, b = [], []
            for hub, role, name, text in zip(*(batch[c] for c in ("hub", "role", "doc_id", "text"))):
                items = shingles(text.as_py())
                if not role.as_py():
                    own = items
                    continue
                shared = len(own) + len(items) - len(np.union1d(own, items))
                if 100 * shared >= percent * (len(own) + len(items) - shared):
                    a.append(hub.as_py())
                    b.append(name.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return meeting.mapInArrow(confirm, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of ``sets`` share, in row a and column b for a < b."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    column = np.where(counts > FEW_TEXTS, np.cumsum(counts > FEW_TEXTS) - 1, -1)[item]
    for first in range(0, column.max(initial=-1) + 1, COLUMNS):
        part = (column >= first) & (column < first + COLUMNS)
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owners[part], column[part] - first] = 1
        shared += holds @ holds.T
    rare = np.flatnonzero((counts[item] > 1) & (column < 0))
    rare = rare[np.argsort(item[rare], kind="stable")]
    item, owners = item[rare], owners[rare]
    for step in range(1, FEW_TEXTS):
        same = np.flatnonzero(item[step:] == item[:-step])
        if not len(same):
            break
        np.add.at(shared, (owners[same], owners[same + step]), 1)
    return shared


def crowded_links(crowded: DataFrame, groups: DataFrame, docs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join different ``groups`` (id, component) within ``crowded`` nodes (node, id).

    All members of a node are compared, except those of its largest group
    with each other if that fills more than a block.  ``sizes`` holds id and
    n_shingles.  A task returns each text's link to the first one it is
    connected with, not all confirmed pairs.
    """
    members = stored(crowded.join(groups, "id", "left").join(sizes, "id").select(
        "node", "id", F.coalesce("component", "id").alias("component"),
        (F.col("n_shingles") + TEXT_WEIGHT).alias("weight")), "crowded-nodes")
    parts = members.groupBy("node", "component").agg(F.sum("weight").alias("weight"))
    nodes = parts.groupBy("node").agg(F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("weight"),
                                      F.count(F.lit(1)).alias("groups")).where("groups > 1")
    # Blocks of the largest group are numbered behind those of all others, and don't meet each other.
    own = F.when(F.col("main.weight") > BLOCK_SHINGLES, F.col("main.weight")).otherwise(0)
    nodes = nodes.select("node", F.when(own > 0, F.col("main.component")).alias("main"),
                         F.ceil((F.col("weight") - own) / BLOCK_SHINGLES).alias("others"),
                         F.ceil(own / BLOCK_SHINGLES).alias("mains"))
    in_main = F.coalesce(F.col("component") == F.col("main"), F.lit(False))
    placed = members.join(nodes, "node").withColumn("block", F.when(
        in_main, F.col("others") + F.pmod(F.xxhash64("id"), F.col("mains"))).otherwise(F.pmod(F.xxhash64("id"), F.col("others"))))
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    meeting = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last))).where(
        "with <> block or others + mains = 1").select(
        "node", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "component", F.col("id").alias("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def compare(group: pa.Table) -> pa.Table:
        sets = [shingles(text.as_py()) for text in group["text"]]
        ids, known = group["doc_id"].to_numpy(), group["component"].to_numpy()
        count, shared = np.array([len(s) for s in sets]), overlaps(sets)
        near = 100 * shared >= percent * (count[:, None] + count[None, :] - shared)
        a, b = np.nonzero(np.triu(near & (known[:, None] != known[None, :]), 1))
        root = local_roots(len(ids), a, b)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return meeting.join(texts, "doc_id").groupBy("node", "i", "j").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) by shared five-word shingles: one row per row.

    Documents are linked if they share at least ``percent`` of the union of
    their shingles.  Returns doc_id, n_shingles, ``component_id`` (smallest
    doc_id reachable by links, itself included) and ``kept`` (whether that is
    its own).  Documents without words or text link with nothing.  Rows that
    repeat a doc_id count as the same document.
    """
    found = stored(profiles(docs, percent / 100), "shingle-profiles")
    nodes = [f"nodes{v}" for v in LEVELS]
    sets = stored(found.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), *[F.first(c).alias(c) for c in nodes]), "distinct-sets")
    pairs, crowded = candidate_pairs(sets)
    groups = connected_components(confirmed_links(pairs, docs, percent)).withColumnRenamed("node", "id")
    more = stored(crowded_links(crowded, groups, docs, sets.select("id", "n_shingles"), percent), "crowded-links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(more)).withColumnRenamed("node", "id")
    classes = sets.select("digest", "id").join(groups, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
