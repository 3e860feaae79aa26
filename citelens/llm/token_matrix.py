"""Fixed-width token matrices for training, packed by best-fit decreasing.

Every document becomes its token ids and an end token.  Documents longer than
a row are cut into row-long pieces (the first piece takes what is left over),
nothing is dropped, and the pieces are packed into rows: longest first, each
into the row whose free space fits it most closely.  Blocks of a scan
partition are packed on their own, so ids never cross the network and a lost
task is repeated alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.text_ids import text_encoder

# Tokens packed together: bounds a worker's memory; each block wastes less than about one row.
BLOCK_TOKENS = 4_000_000

MATRIX = pa.schema([
    ("sequence_id", pa.int64()), ("input_ids", pa.binary()), ("position_ids", pa.binary()),
    ("cu_seqlens", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
    ("n_tokens", pa.int32()),
])


class FreeSpace:
    """Open rows by free space, with a segment tree over the space sizes.

    ``tree[leaf + s]`` counts the open rows with ``s`` free places and every
    inner node counts its subtree, so the smallest sufficient space is found
    in a walk of logarithmic length.
    """

    def __init__(self, width: int):
        self.leaf = 1 << width.bit_length()
        self.tree = [0] * (2 * self.leaf)
        self.rows: dict[int, list[int]] = {}

    def add(self, row: int, space: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._count(space, 1)

    def _count(self, space: int, change: int) -> None:
        node = self.leaf + space
        while node:
            self.tree[node] += change
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (row, space) of a row with the least space >= ``length``."""
        node = self.leaf + length
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaf:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        space = node - self.leaf
        self._count(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Rows of item numbers whose lengths add up to ``width`` at most."""
    rows: list[list[int]] = []
    free = FreeSpace(width)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if found := free.take(length):
            row, space = found
            rows[row].append(item)
        else:
            row, space = len(rows), width
            rows.append([item])
        if space > length:
            free.add(row, space - length)
    return rows


def piece_starts(length: int, width: int) -> range:
    """Where the pieces of a document of ``length`` tokens start, but for the first (always 0)."""
    return range((length - 1) % width + 1, length, width)


def token_matrix(docs: DataFrame, tokenizer: str, width: int = 1024, end_id: int = 50256) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into rows of ``width`` tokens.

    One output row per sequence:

    * ``input_ids``: ``width`` little-endian numbers, unsigned 16-bit if
      ``end_id`` and the vocabulary fit and 32-bit otherwise; free places at
      the end hold ``end_id``
    * ``position_ids``: the same type and length; restarts at 0 with every piece
    * ``cu_seqlens``: 0 and the end of each piece (the free places belong to none)
    * ``doc_ids``, ``starts``: document of each piece and its first token there
    * ``n_tokens``: places in use

    A null text counts as empty (one end token), repeated rows are packed
    each, and a null doc_id stays null.  ``tokenizer`` is a rank file
    that all workers can read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        held = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = np.frombuffer(encoder.ids(text.as_py() or ""), "<u4")
                ids.append(own.astype("<u2") if not len(own) or own.max() < 65536 else own)
                names.append(name)
                held += len(own) + 1
                if held >= BLOCK_TOKENS:
                    yield from _rows(names, ids, width, end_id, number)
                    number += held
                    ids, names, held = [], [], 0
        if names:
            yield from _rows(names, ids, width, end_id, number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, "
              "doc_ids array<long>, starts array<long>, n_tokens int")


def _rows(names: list, ids: list[np.ndarray], width: int, end_id: int, number: int,
          at_once: int = 1024) -> Iterator[pa.RecordBatch]:
    kind = "<u2" if max(end_id, width) < 65536 and all(x.dtype.itemsize == 2 for x in ids) else "<u4"
    pieces: list[tuple[int, int, int]] = []
    for doc, own in enumerate(ids):
        cuts = [0, *piece_starts(len(own) + 1, width), len(own) + 1]
        pieces += [(doc, a, b) for a, b in zip(cuts, cuts[1:])]
    rows = best_fit_decreasing(np.array([b - a for _, a, b in pieces]), width)
    for first in range(0, len(rows), at_once):
        some = rows[first:first + at_once]
        tokens = np.full((len(some), width), end_id, kind)
        places = np.zeros((len(some), width), kind)
        ends = []
        for k, row in enumerate(some):
            at = [0]
            for item in row:
                doc, a, b = pieces[item]
                own = ids[doc][a:b]  # the end token is there already
                tokens[k, at[-1]:at[-1] + len(own)] = own
                places[k, at[-1]:at[-1] + b - a] = np.arange(b - a)
                at.append(at[-1] + b - a)
            ends.append(at)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(number + first, number + first + len(some)), pa.int64()),
            pa.array([x.tobytes() for x in tokens]), pa.array([x.tobytes() for x in places]),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([[names[pieces[i][0]] for i in row] for row in some], pa.list_(pa.int64())),
            pa.array([[pieces[i][1] for i in row] for row in some], pa.list_(pa.int64())),
            pa.array([at[-1] for at in ends], pa.int32())], schema=MATRIX)
