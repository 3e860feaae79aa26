"""Few training sequences by swap-based local search.

Documents are cut into pieces no longer than a sequence, and the pieces are
packed in groups of bounded size.  From a best-fit start, pieces move out of
the emptiest sequence of a group into fuller ones: alone, in exchange for a
shorter piece, or two in exchange for one.  Every step raises the sum of
squared fills, so the search ends, and a sequence that runs empty is saved.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.text_ids import text_encoder

# Pieces packed together; each group wastes less than about one sequence.
GROUP_PIECES = 5_000


def document_pieces(docs: DataFrame, tokenizer: str, width: int = 1024, end_id: int = 2,
                    special: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): doc_id, piece, start, length, ids_crc32.

    A document is its ids and ``end_id``; null texts count as empty.  Only
    documents longer than ``width`` are cut, and only their first piece may be
    shorter.  The checksum covers the piece's ids as unsigned little-endian
    32-bit numbers.  ``special`` tokens (text, id) are recognised in the
    texts; by default there are none.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, special=special)
        for batch in batches:
            rows = []
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(encoder.ids(text.as_py() or "") + end)
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % width + 1, n, width), n]
                rows += [(name, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], width: int) -> list[list[int]]:
    """A first packing: longest pieces first, each where it leaves the least space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []  # (space, bin), sorted
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(open_bins, (lengths[item], -1))
        if at < len(open_bins):
            space, number = open_bins.pop(at)
        else:
            space, number = width, len(bins)
            bins.append([])
        bins[number].append(item)
        if space > lengths[item]:
            insort(open_bins, (space - lengths[item], number))
    return bins


def local_search(bins: list[list[int]], lengths: list[int], width: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges until none can be saved this way."""
    size = np.asarray(lengths, np.int64)
    home = np.empty(len(size), np.int64)
    for number, items in enumerate(bins):
        home[items] = number
    free = np.array([width - sum(lengths[i] for i in items) for items in bins], np.int64)
    bins = [set(items) for items in bins]
    least = -(-int(size.sum()) // width)
    used = len(bins)
    stuck = np.zeros(len(bins), bool)
    while used > least:
        candidates = np.flatnonzero((free > 0) & (free < width) & ~stuck)
        if not len(candidates):
            break
        source = int(candidates[np.argmax(free[candidates])])
        step = _best_step(source, bins, size, home, free)
        if step is None:
            stuck[source] = True  # until a sequence changes that it could fill
            continue
        out, back, target = step
        for item in out:
            bins[source].remove(item)
            bins[target].add(item)
            home[item] = target
        if back is not None:
            bins[target].remove(back)
            bins[source].add(back)
            home[back] = source
        moved = int(size[out].sum()) - (int(size[back]) if back is not None else 0)
        free[source] += moved
        free[target] -= moved
        for changed in (source, target):
            stuck[changed] = False
            if free[changed]:
                stuck[free >= free[changed]] = False
        used -= not bins[source]
    return [sorted(items) for items in bins if items]


def _best_step(source: int, bins: list[set], size: np.ndarray, home: np.ndarray, free: np.ndarray):
    """(pieces out, piece back or None, target) that shifts most tokens to a bin at least as full."""
    items = sorted(bins[source])
    room = np.where(free <= free[source], free, 0)
    room[source] = 0
    best, step, most = 0, None, room.max()
    own = {item: int(size[item]) for item in items}
    for item in items:  # move
        if best < own[item] <= most:
            fits = np.flatnonzero(room >= own[item])
            best, step = own[item], ([item], None, int(fits[np.argmin(room[fits])]))
    if step:
        return step
    others = np.flatnonzero(room[home] > 0)
    if not len(others):
        return None
    space, lengths = room[home[others]], size[others]
    pairs = [[a, b] for k, a in enumerate(items) for b in items[k + 1:]]
    for out in [[a] for a in items] + pairs:  # one for one, then two for one
        gain = sum(map(own.get, out)) - lengths
        gain[gain > space] = 0
        k = int(gain.argmax())
        if gain[k] > best:
            best, step = int(gain[k]), (out, int(others[k]), int(home[others[k]]))
    return step


def pack_pieces(pieces: DataFrame, width: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, start, length, ids_crc32).

    ``pieces`` must give the same rows whenever it is read (a stored table or
    a function of one).  Groups are drawn by a hash that includes the
    partition, so repeated rows spread over them as well.
    """
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.spark_partition_id()), F.lit(groups))

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32", "length")])
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(local_search(best_fit(lengths, width), lengths, width)):
            at = 0
            for item in items:
                sequence[item], offset[item] = (key[0].as_py() << 32) + number, at
                at += lengths[item]
        return (group.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    return pieces.withColumn("pack_group", key).groupBy("pack_group").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
