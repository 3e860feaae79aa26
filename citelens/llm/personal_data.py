"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns and checksums find the plain forms.  A character tagger, trained on
those and on disguised variants of them, adds forms that no pattern spells
out.  It reads overlapping windows, joins their scores and decodes each
stretch of them as a whole.  All four kinds hold a digit
or an "@", so windows without either can't hold any and are passed over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.char_tagger import CharTagger
from citelens.llm.stored import drawn

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits either fits from its first digit or not at all.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")

WINDOW = 96
HALF = WINDOW // 2
# How much each place of a window counts where windows overlap.
WEIGHTS = (np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1).astype(np.float32)
# Windows that the tagger reads at once, and bytes of text that are worked on at once.
WINDOWS_AT_ONCE = 256
TEXT_AT_ONCE = 2 << 20
SAMPLE_DOCS = 12_000
SAMPLE_WINDOWS = 100_000
# What a tagged address must show at least: words on both sides of the "@" and a name with a dot behind it.
ADDRESS = re.compile(r"\w\s*@\s*\w.*?\.\s*\w", re.S)
# Character codes: one for each ASCII mark, and one each for letters by case, digits, white space and the rest.
CODES = np.array([ord(" ") if chr(c).isspace() else ord("0") if chr(c).isdigit() else ord("A") if chr(c).isupper()
                  else ord("a") if chr(c).isalpha() else c for c in range(128)] + [1], np.uint8)

Span = tuple[str, int, int]


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, a few at a time: a part ends after about ``TEXT_AT_ONCE`` bytes of text.

    What Python makes of a part takes many times the room of its texts.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of those before it."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plausible(kind: str, found: str) -> bool:
    """Whether the digits of a found string suit its kind."""
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        parts = re.findall(r"[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 if kind == "phone" else "@" in found


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, leftmost first and without overlaps within a kind."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            spans.append(("email", start, free))
        at = text.find("@", free)
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return spans


def character_codes(text: str) -> np.ndarray:
    return CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an "@"; the first begins half before the text."""
    found = np.unique([m.start() // HALF for m in SIGN.finditer(text)]).astype(int)
    return sorted({int(k) * HALF - back for k in found for back in (0, HALF)})


def cut(codes: np.ndarray, start: int) -> np.ndarray:
    """The window of ``codes`` at ``start``, filled with zeros beyond the text."""
    part = codes[max(start, 0):start + WINDOW]
    return np.pad(part, (max(-start, 0), WINDOW - max(-start, 0) - len(part)))


def disguised(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """``text`` with its phone numbers lacking "+" and country code, and spaces around some "@"."""
    out, moved, at = [], [], 0
    size = 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start < at:
            continue
        own = text[start:end]
        if kind == "phone" and " " in own:
            own = own[own.index(" ") + 1:]
        elif kind == "email":
            own = own.replace("@", " @ ")
        out += [text[at:start], own]
        size += start - at
        moved.append((kind, size, size + len(own)))
        size += len(own)
        at = end
    return "".join([*out, text[at:]]), moved


def training_windows(text: str, most: int = 40) -> Iterator[tuple[bytes, bytes]]:
    """Codes and tags of up to ``most`` windows, spread over the whole text, plain and disguised."""
    plain = pattern_spans(text)
    for own, spans in [(text, plain)] + [disguised(text, plain)] * bool(plain):
        codes, tags = character_codes(own), np.zeros(len(own), np.uint8)
        for kind, start, end in spans:
            tags[start:end] = KINDS.index(kind) + 1
        starts = windows(own)
        for start in starts[::max(1, -(-len(starts) // most))]:
            yield cut(codes, start).tobytes(), cut(tags, start).tobytes()


def fit_tagger(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, steps: int = 300,
               sample_windows: int = SAMPLE_WINDOWS) -> CharTagger | None:
    """Train on about ``sample_docs`` rows of ``docs`` (doc_id, text), labelled by the patterns.

    Only texts that hold a digit or an "@" teach anything; None if there is
    no such text.  Windows are cut out where the texts are read; the driver
    gets ``sample_windows`` of them at most, of 200 bytes each.
    """
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            found = [pair for text in batch["text"].to_pylist() for pair in training_windows(text)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in found], pa.binary()) for side in (0, 1)], names=["codes", "tags"])

    sample = drawn(docs.select("doc_id", "text"), "doc_id", sample_docs).where(F.col("text").rlike("[0-9@]"))
    rows = sample.select("text").mapInArrow(prepare, "codes binary, tags binary").orderBy(
        F.xxhash64("codes", "tags"), "codes", "tags").limit(sample_windows).collect()
    if not rows:
        return None
    inputs, tags = (np.frombuffer(b"".join(row[side] for row in rows), np.uint8).reshape(-1, WINDOW).astype(np.int64) for side in (0, 1))
    tagger = CharTagger(129, len(KINDS) + 1)
    tagger.fit(inputs, tags, steps)
    return tagger


def stretches(starts: set[int]) -> list[tuple[int, int]]:
    """First start and number of each row of overlapping windows."""
    found: list[tuple[int, int]] = []
    for start in sorted(starts):
        if found and start == found[-1][0] + found[-1][1] * HALF:
            found[-1] = (found[-1][0], found[-1][1] + 1)
        else:
            found.append((start, 1))
    return found


def tags_of_stretches(codes: list[np.ndarray], places: list[tuple[int, int, int]], tagger: CharTagger) -> list[np.ndarray]:
    """Tags of each stretch (text, first start, windows): its windows' scores are joined, then decoded as one row."""
    every = [(k, start + n * HALF) for k, start, count in places for n in range(count)]
    scores = np.concatenate([tagger.emissions(np.stack([cut(codes[k], start) for k, start in every[a:a + WINDOWS_AT_ONCE]]))[0]
                             for a in range(0, len(every), WINDOWS_AT_ONCE)])
    # A window knows most about its middle.
    scores *= WEIGHTS[None, :, None]
    out, at = [], 0
    for _, _, count in places:
        own = np.zeros(((count + 1) * HALF, scores.shape[2]), scores.dtype)
        weight = np.zeros(len(own), scores.dtype)
        for n in range(count):
            own[n * HALF:n * HALF + WINDOW] += scores[at + n]
            weight[n * HALF:n * HALF + WINDOW] += WEIGHTS
        at += count
        out.append(own / weight[:, None])
    tags: list[np.ndarray] = [None] * len(out)
    for length in {len(own) for own in out}:
        alike = [k for k, own in enumerate(out) if len(own) == length]
        for k, path in zip(alike, tagger.path(np.stack([out[k] for k in alike]))):
            tags[k] = path
    return tags


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Windows around digits and "@" are read; while a span touches the edge of
    what was read, twice as much beyond it is read as well.
    """
    wanted = {k: set(found) for k, text in enumerate(texts) if (found := windows(text))}
    codes = [character_codes(text) if k in wanted else np.zeros(0, np.uint8) for k, text in enumerate(texts)]
    spans: list[list[Span]] = [[] for _ in texts]
    further = 1
    while wanted:
        places = [(k, *stretch) for k, starts in wanted.items() for stretch in stretches(starts)]
        for k in wanted:
            spans[k] = []
        more: dict[int, set[int]] = {}
        for a in range(0, len(places), 1000):
            some = places[a:a + 1000]
            for (k, start, count), tags in zip(some, tags_of_stretches(codes, some, tagger)):
                edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
                for first, last in zip(edges, edges[1:]):
                    if tags[first]:
                        spans[k].append((KINDS[tags[first] - 1], max(start + first, 0), min(start + last, len(texts[k]))))
                if tags[0] and start > 0:
                    more.setdefault(k, set()).update(range(max(start - further * HALF, -HALF), start, HALF))
                end = start + len(tags)
                if tags[-1] and end < len(texts[k]):
                    more.setdefault(k, set()).update(range(end - HALF, min(end + (further - 1) * HALF, len(texts[k])), HALF))
        wanted = {k: wanted[k] | starts for k, starts in more.items()}
        further *= 2
    return spans


def personal_spans(texts: list[str | None], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """(spans of the patterns, all spans) of each text, ordered by kind and start.

    A tagged span is added if its digits suit the kind, it isn't part of a
    longer word or number, and no pattern span overlaps it.
    """
    texts = [text or "" for text in texts]
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger) if tagger else [[]] * len(texts)):
        base = pattern_spans(text) if SIGN.search(text) else []
        more = [(kind, a, b) for kind, a, b in tagged
                if plausible(kind, text[a:b]) and (kind != "email" or ADDRESS.search(text[a:b])) and not text[a - 1:a].isalnum() and not text[b:b + 1].isalnum()
                and not text[a].isspace() and not text[b - 1].isspace() and all(b <= c or d <= a for _, c, d in base)]
        out.append((base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def found_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text); a null text is empty.

    Columns: doc_id, the number of spans of each kind, ``base_sha256`` (of
    the written spans that the patterns find) and ``spans`` (all of them,
    written as kind:start:end in characters, the end not included).
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            found = personal_spans(batch["text"].to_pylist(), tagger)
            counts = [pa.array([sum(s[0] == kind for s in spans) for _, spans in found], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts,
                 pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([written(spans) for _, spans in found], pa.string())],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, as in [email].

    Overlapping spans are replaced together, by the first one's kind.  Other
    columns pass unchanged, but a column ``n_chars`` gets the new length.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            texts = batch["text"].to_pylist()
            for k, (_, spans) in enumerate(personal_spans(texts, tagger)):
                if spans:
                    texts[k] = _replaced(texts[k], spans)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = docs.mapInArrow(mask, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def _replaced(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
