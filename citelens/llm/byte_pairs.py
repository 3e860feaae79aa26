"""Byte-level BPE by prefix dynamic programming.

Every prefix of a byte string has exactly one last token that a full
encoding of that prefix can end with.  Storing it for each prefix makes an
encoding appendable: a longer text continues from the stored prefixes, and
after an edit only the prefixes behind it are looked up anew.  The whole
encoding is read off backwards from the end.
"""

from __future__ import annotations

import functools
import hashlib
import os
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.text_ids import SPLIT_PATTERN, WordMemory, read_ranks

# White space as Unicode defines it; the regex module's own class holds four control characters more.
WHITE = r"\p{White_Space}"
# Prefixes and token pairs remembered by a worker.
ROOM = 400_000
# Prefixes of longer matches are not shared between matches.
LONGEST_SHARED = 32


def split_pattern(pattern: str = SPLIT_PATTERN) -> regex.Pattern:
    return regex.compile(pattern.replace(r"[^\s", f"[^{WHITE}").replace(r"\S", rf"[^{WHITE}]").replace(r"\s", WHITE))


class PrefixEncoder:
    """Encodes and decodes by the ranks of a vocabulary (bytes -> id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.find = split_pattern(pattern).findall
        self.find_from = split_pattern(pattern).finditer
        tails: dict[bytes, set[int]] = defaultdict(set)
        for token in ranks:
            if len(token) > 2:
                tails[token[-3:]].add(len(token))
        # Token lengths worth trying at the end of a prefix, by its last three bytes.
        self.lengths = {tail: (*sorted(n, reverse=True), 2, 1) for tail, n in tails.items()}
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.last: dict[bytes, int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        size = max(self.bytes_of, default=-1) + 1
        self.spelled = SpellingTable([self.bytes_of.get(i, b"") for i in range(size)])
        self.numbers = SpellingTable([b"%d " % i for i in range(size)])

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens of a short string by merging its lowest-ranked neighbours first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, 1 << 40), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, k = min(ranked)
            if rank == 1 << 40:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def follows(self, before: int, token: int) -> bool:
        """Whether an encoding can have ``token`` right after ``before`` (-1: at its start)."""
        known = self.fits.get((before, token))
        if known is None:
            pair = [self.bytes_of[t] for t in (before, token) if t >= 0]
            known = self.merged(b"".join(pair)) == pair
            if len(self.fits) >= ROOM:
                self.fits.clear()
            self.fits[before, token] = known
        return known

    def last_token(self, data: bytes, end: int, before) -> int:
        """The last token of ``data[:end]``; ``before(i)`` gives that of ``data[:i]``."""
        for n in self.lengths.get(data[max(0, end - 3):end], (2, 1)):
            if n <= end and (token := self.ranks.get(data[end - n:end])) is not None \
                    and self.follows(before(end - n) if end > n else -1, token):
                return token
        raise ValueError("the vocabulary lacks a single byte")

    def encode_match(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        if len(data) > LONGEST_SHARED:
            table = [-1]
            for end in range(1, len(data) + 1):
                table.append(self.last_token(data, end, table.__getitem__))
            before = table.__getitem__
        else:
            if len(self.last) >= ROOM:
                self.last.clear()
            known = len(data)
            while known and data[:known] not in self.last:
                known -= 1
            before = lambda i: self.last[data[:i]]
            for end in range(known + 1, len(data) + 1):
                self.last[data[:end]] = self.last_token(data, end, before)
        ids, end = [], len(data)
        while end:
            ids.append(before(end))
            end -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as unsigned 32-bit numbers."""
        return array("I", [i for m in self.find(text) for i in self.encode_match(m.encode())]).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        return self.spelled.join(ids)


class EditableText:
    """A text with its ids, which follow appends and edits without encoding all of it again.

    Of every match of the split pattern, the last token of each byte prefix is
    kept.  What a change can't reach stays as it is, and a match that only
    grows or changes its end goes on from the prefixes it shares.
    """

    # Characters behind a match that decide where it ends.
    SEEN_AHEAD = 2

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.tables: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to before ``end``."""
        old, behind, shift = self.text, start + len(new), len(new) - (end - start)
        self.text = old[:start] + new + old[end:]
        ends = [*self.starts[1:], len(old)]
        first = bisect_right(ends, start - self.SEEN_AHEAD, hi=len(self.starts))
        at = self.starts[first] if first < len(self.starts) else len(old)
        starts, tables, rest = [], [], len(self.starts)
        for match in self.encoder.find_from(self.text, at):
            same = bisect_left(self.starts, match.start() - shift)
            if match.start() >= behind and same < len(self.starts) and self.starts[same] == match.start() - shift:
                rest = same  # from here on, all matches are as they were
                break
            data, table = match[0].encode(), [-1]
            if not starts and first < len(self.starts):
                before = old[at:ends[first]].encode()
                table = self.tables[first][:len(os.path.commonprefix([data, before])) + 1]
            for size in range(len(table), len(data) + 1):
                table.append(self.encoder.last_token(data, size, table.__getitem__))
            starts.append(match.start())
            tables.append(table)
        self.starts[first:] = starts + [s + shift for s in self.starts[rest:]]
        self.tables[first:] = tables + self.tables[rest:]

    def ids(self) -> list[int]:
        found = []
        for table in reversed(self.tables):
            end = len(table) - 1
            while end:
                found.append(table[end])
                end -= len(self.encoder.bytes_of[table[end]])
        return found[::-1]


class SpellingTable:
    """Byte strings by number, joined for whole arrays of numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.letters = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, numbers: np.ndarray, at_once: int = 1 << 18) -> bytes:
        joined = []
        for k in range(0, len(numbers), at_once):
            some = numbers[k:k + at_once]
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            shift = np.repeat(self.starts[some] - (ends - sizes), sizes)
            joined.append(self.letters[shift + np.arange(len(shift))].tobytes())
        return b"".join(joined)


@functools.lru_cache(maxsize=2)
def rank_encoder(path: str, pattern: str = SPLIT_PATTERN) -> tuple[PrefixEncoder, WordMemory]:
    """Encoder of a rank file (base64 token and rank per line); one per worker process and file."""
    encoder = PrefixEncoder(read_ranks(path), pattern)
    return encoder, WordMemory(encoder.encode, room=400_000)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` (doc_id, text) with ``ids`` array<int>; a null text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, memory = rank_encoder(ranks)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids = [np.frombuffer(memory.ids(t.as_py() or ""), "<u4").astype(np.int32) for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))],
                                                 names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every text of ``docs`` and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the bytes decoded from those ids).  Null
    texts count as empty; repeated rows give repeated results.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, memory = rank_encoder(ranks)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = np.frombuffer(memory.ids(text.as_py() or ""), "<u4")
                rows.append((len(ids), hashlib.sha256(encoder.numbers.join(ids)[:-1]).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest()))
            n, written, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
