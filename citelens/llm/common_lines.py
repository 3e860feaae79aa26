"""Drop lines that many documents share, such as menus, notices and licence text.

Hashes of all lines are range-partitioned and sorted by hash, document and
position, so one pass over each partition meets every line's documents in
order.  What comes back is a compressed bitmap per document that says
which lines stay; texts take no part in the search.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelens.llm.stored import stored

# Spark's array of line numbers that one document gives for one line key.
LINES = T.ArrayType(T.IntegerType())


def line_key(line: bytes) -> bytes:
    """A line as it is compared: without ASCII white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def identified(docs: DataFrame, key: str) -> DataFrame:
    """(key, text_id, text) of every row; ``text_id`` tells apart the texts of rows that share a key."""
    return docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text"))


def _schema(key_type: T.DataType, **columns: T.DataType) -> T.StructType:
    types = {"key": key_type, "text_id": T.LongType(), **columns}
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


def line_places(docs: DataFrame, least_length: int) -> DataFrame:
    """(key, text_id, hash, first, lines): where the distinct lines of each identified row stand."""
    schema = _schema(docs.schema["key"].dataType, hash=T.BinaryType(), first=T.IntegerType(), lines=LINES)

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, lines = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own: dict[bytes, list[int]] = {}
                for number, line in enumerate((text or b"").split(b"\n")):
                    found = line_key(line)
                    if len(found) >= least_length and len(found.decode("utf-8", "replace")) >= least_length:
                        own.setdefault(xxhash.xxh3_128_digest(found), []).append(number)
                rows.extend([row] * len(own))
                hashes.extend(own)
                lines.extend(own.values())
            chosen = batch.select(["key", "text_id"]).take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*chosen.columns, pa.array(hashes, pa.binary()), pa.array([n[0] for n in lines], pa.int32()),
                                   pa.array(lines, pa.list_(pa.int32()))], names=schema.names)

    return docs.mapInArrow(places, schema)


def repeats_reader(least_docs: int):
    """A ``mapInArrow`` function that passes on the places of lines with ``least_docs`` documents or more.

    It reads sorted places once and holds fewer than ``least_docs`` of them.
    A hash can go on in the next partition only if it is the first or last
    of its own.  Those few documents that stay below the limit there are
    passed on with the hash, as is the number of documents seen, so that the
    partitions' numbers can be added up.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, last, seen, is_first = None, None, 0, True
        held: list[tuple] = []
        out: list[tuple] = []

        def close(at_edge: bool) -> None:
            if at_edge and current is not None:
                out.extend((*place, current, 1) for place in held)
                if not held:
                    out.append((None, None, None, current, seen))

        def passed_on(key_type: pa.DataType) -> pa.RecordBatch:
            types = (key_type, pa.int64(), pa.list_(pa.int32()), pa.binary(), pa.int64())
            columns = zip(*out) if out else [[]] * len(types)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "text_id", "lines", "hash", "docs"])

        for batch in batches:
            for place in zip(*(batch.column(c).to_pylist() for c in ("key", "text_id", "lines", "hash"))):
                *place, found = place
                if found != current:
                    close(is_first)
                    is_first = current is None
                    current, seen, held = found, 0, []
                elif place[:2] == last:  # a copy of the row
                    continue
                last = place[:2]
                seen += 1
                if seen < least_docs:
                    held.append(place)
                else:
                    out.extend((*p, None, None) for p in (*held, place))
                    held = []
            yield passed_on(batch.column("key").type)
            out.clear()
        if current is not None:
            close(True)
            yield passed_on(batch.column("key").type)

    return read


@F.pandas_udf(T.BinaryType())
def keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bitmap of the line numbers at least up to the last dropped one: 1 stays, 0 goes."""
    def packed(lines: np.ndarray) -> bytes:
        keep = np.ones((max(lines) // 8 + 1) * 8, np.uint8)  # whole bytes
        keep[lines] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(packed)


def line_bitmaps(docs: DataFrame, least_docs: int = 10, least_length: int = 1) -> DataFrame:
    """(key, text_id, keep) of those :func:`identified` documents that lose lines.

    A line goes, wherever it stands, when ``least_docs`` documents or more
    have it, compared by :func:`line_key`; keys below ``least_length`` code
    points stay.  ``keep`` is the :func:`keep_bitmap` of a document.
    """
    places = line_places(docs, least_length)
    # The document belongs to the range, so a line that is everywhere is spread over many partitions.
    ordered = places.repartitionByRange("hash", "key", "text_id").sortWithinPartitions("hash", "key", "text_id", "first")
    schema = _schema(docs.schema["key"].dataType, lines=LINES, hash=T.BinaryType(), docs=T.LongType())
    repeats = stored(ordered.mapInArrow(repeats_reader(least_docs), schema), "repeated-lines")
    # At most two hashes for each partition are open.
    edges = repeats.where("hash is not null")
    common = edges.groupBy("hash").agg(F.sum("docs").alias("all")).where(F.col("all") >= least_docs).select("hash")
    found = repeats.where("hash is null").unionByName(edges.where("lines is not null").join(common, "hash", "left_semi"))
    return found.groupBy("key", "text_id").agg(keep_bitmap(F.flatten(F.collect_list("lines"))).alias("keep"))


def kept_lines(text: bytes, keep: bytes | None) -> list[bytes]:
    """The lines of ``text`` that its bitmap keeps; all without one."""
    lines = text.split(b"\n")
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    return [line for line, bit in zip(lines, bits) if bit] + lines[len(bits):]


def without_common_lines(docs: DataFrame, key: str = "doc_id", least_docs: int = 10, least_length: int = 1,
                         digest: bool = False) -> DataFrame:
    """``docs`` (``key``, text and any other columns) without the lines that many documents share.

    Adds ``n_lines``, the lines before, and ``n_dropped``.  A null or empty
    text is one empty line; a null stays null.  Rows with equal key and
    text are one document, others count one by one, also without a key.
    With ``digest``, the SHA-256 of the kept text takes the place of ``text``.
    Existing columns n_lines and n_dropped are replaced; no text is null
    with ``digest``.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    bitmaps = line_bitmaps(identified(docs, key), least_docs, least_length).withColumnsRenamed({"key": "_key", "text_id": "_id"})
    whole = docs.select(F.struct(*rest).alias("row"), F.col(key).alias("key"), F.xxhash64("text").alias("text_id"),
                        F.col("text").cast("binary").alias("text"))
    # Texts are moved once at every input size; of the two sides only the small bitmaps are held in memory.
    joined = whole.join(bitmaps.hint("shuffle_hash"), F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_id") == F.col("_id")), "left")
    schema = T.StructType([whole.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
                kept = kept_lines(text or b"", keep)
                joined_text = b"\n".join(kept)
                if digest:
                    texts.append(hashlib.sha256(joined_text).hexdigest())
                else:
                    texts.append(None if text is None else joined_text.decode("utf-8", "replace"))
                lines.append((text or b"").count(b"\n") + 1)
                dropped.append(lines[-1] - len(kept))
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()),
                                   pa.array(dropped, pa.int64())], names=schema.names)

    return joined.select("row", "text", "keep").mapInArrow(apply, schema).select("row.*", "text", "n_lines", "n_dropped")
