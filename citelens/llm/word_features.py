"""Words and word runs of whole texts as hash buckets, found by one automaton scan.

Texts are turned into words between single-byte delimiters.  An Aho-Corasick
automaton holds the words met so far, each between two delimiters, with its
checksum and length; a scan gives these for every known word of a text.  The
checksum of a run of words is composed from those of its parts, so no text is
hashed again.  Words the automaton doesn't know yet are hashed once and added:
what it knows changes the speed, never the result.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Digits, a-z and everything outside ASCII belong to words; A-Z is lower-cased.
DELIMITER = 0x20
WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
NORMALISED = bytes(b if b in WORD_BYTES else DELIMITER for b in bytes(range(256)).lower())
CRC_POLYNOMIAL = 0xEDB88320
# Texts are scanned together in blocks of about this many bytes.
BLOCK_BYTES = 8 << 20


def _checksum_tables() -> np.ndarray:
    """``tables[k, i, v]``: what byte ``i`` of a checksum, being ``v``, becomes behind 2**k zero bytes."""
    def applied(columns: list[int], value: int) -> int:
        out = 0
        for bit in range(32):
            if value >> bit & 1:
                out ^= columns[bit]
        return out

    columns = [CRC_POLYNOMIAL, *(1 << bit for bit in range(31))]  # behind one zero bit
    for _ in range(3):
        columns = [applied(columns, c) for c in columns]
    tables = []
    for _ in range(32):
        tables.append([[applied(columns, v << 8 * i) for v in range(256)] for i in range(4)])
        columns = [applied(columns, c) for c in columns]
    return np.array(tables, np.uint32)


CHECKSUM_TABLES = _checksum_tables()


def joined_checksums(left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray) -> np.ndarray:
    """Checksums of joined texts from those of their two parts and the byte length of the second."""
    out = left.astype(np.uint32)
    lengths = np.asarray(right_lengths, np.int64)
    for k in range(int(lengths.max(initial=0)).bit_length()):
        grows = np.flatnonzero(lengths >> k & 1)
        value, table = out[grows], CHECKSUM_TABLES[k]
        out[grows] = table[0, value & 255] ^ table[1, value >> 8 & 255] ^ table[2, value >> 16 & 255] ^ table[3, value >> 24]
    return out ^ right.astype(np.uint32)


class WordAutomaton:
    """Known words with their checksums and lengths.

    About ``room`` words are kept, which bounds the memory of a worker;
    others are hashed wherever they come up.
    """

    def __init__(self, room: int = 200_000):
        self.room = room
        self.automaton = ahocorasick.Automaton()
        self.size = 0
        self.waiting: dict[bytes, int] = {}

    def learn(self) -> None:
        """Add the waiting words, once they are many enough to be worth a new automaton."""
        if self.size < self.room and len(self.waiting) > self.size // 2:
            for word, checksum in self.waiting.items():
                # One number holds both: the length above the 32 bits of the checksum.
                self.automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | checksum)
            self.size += len(self.waiting)
            self.waiting = {}
            self.automaton.make_automaton()

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Checksum and length of every word, in order, and the number of words in each text."""
        data = b" " + b" ".join(texts).translate(NORMALISED) + b" "
        in_word = np.frombuffer(data, np.uint8) != DELIMITER
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, stops = edges[::2], edges[1::2]
        payloads = np.full(len(starts), -1, np.int64)
        if self.size:
            found = np.fromiter(self.automaton.iter(data.decode("latin-1")), "i8,i8")
            payloads[np.searchsorted(stops, found["f0"])] = found["f1"]
        for k in np.flatnonzero(payloads < 0).tolist():
            word = data[starts[k]:stops[k]]
            checksum = self.waiting.get(word)
            if checksum is None:
                checksum = zlib.crc32(word)
                if len(word) <= 64 and self.size + len(self.waiting) < self.room:
                    self.waiting[word] = checksum
            payloads[k] = len(word) << 32 | checksum
        self.learn()
        ends = np.cumsum([len(t) + 1 for t in texts])
        counts = np.diff(np.searchsorted(starts, ends, side="right"), prepend=0)
        return (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32, counts


@functools.lru_cache(maxsize=1)
def shared_automaton() -> WordAutomaton:
    """The automaton of this worker process, which learns from all texts it scans."""
    return WordAutomaton()


def run_checksums(checksums: np.ndarray, lengths: np.ndarray, counts: np.ndarray,
                  longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Checksum of every run of 1 to ``longest`` words that lies in one text, and its text's number."""
    text = np.repeat(np.arange(len(counts)), counts)
    found, places = [checksums], [text]
    if longest == 1:
        return checksums, text
    # A following word counts with the space before it.
    spaced = joined_checksums(np.full(len(checksums), zlib.crc32(b" "), np.uint32), checksums, lengths)
    runs = checksums
    for n in range(1, longest):
        inside = text[n:] == text[:-n]
        runs = joined_checksums(runs[:-1], spaced[n:], lengths[n:] + 1)
        found.append(runs[inside])
        places.append(text[n:][inside])
    return np.concatenate(found), np.concatenate(places)


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_buckets(docs: DataFrame, key: str | None = None, longest: int = 1, buckets: int = 10_000,
                 text: str = "text") -> DataFrame:
    """(``key``, n_words int, buckets array<int>) of every row: the bucket of each run of 1 to ``longest`` words.

    Repeats stay.  A null or empty text, or one without words, gives 0 words
    and an empty list.  Other columns are not read.
    """
    keys = [] if key is None else [key]
    schema = T.StructType([*(docs.schema[k] for k in keys), T.StructField("n_words", T.IntegerType()),
                           T.StructField("buckets", T.ArrayType(T.IntegerType()))])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks([t or b"" for t in batch.column("_text").to_pylist()]):
                checksums, lengths, counts = shared_automaton().scan(block)
                runs, places = run_checksums(checksums, lengths, counts, longest)
                order = np.argsort(places, kind="stable") if longest > 1 else slice(None)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=len(block)))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                 pa.array((runs[order] % buckets).astype(np.int32)))
                columns = [batch.column(k).slice(done, len(block)) for k in keys]
                yield pa.record_batch([*columns, pa.array(counts, pa.int32()), lists], names=schema.names)
                done += len(block)

    return docs.select(*keys, F.col(text).cast("binary").alias("_text")).mapInArrow(scan, schema)


def bucket_counts(scanned: DataFrame) -> DataFrame:
    """(bucket, n) over all rows; combined before the shuffle to at most one row per task and bucket."""
    return scanned.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def seeded_fraction(seed: int, key: str) -> Column:
    """A number between 0 and 1, both excluded, that the seed and the key decide; a null key counts as empty."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    return (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
