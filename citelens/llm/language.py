"""Language identification with one character language model per language.

The models are interpolated Kneser-Ney n-gram models over the letters of a
word (white space marks its ends), fitted on a bounded sample of labelled
texts.  A text gets the language of lowest cross-entropy per letter, and is
rejected if it fits even that one worse than texts held back from training do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelens.llm.text_ids import END_MARKS

ORDER = 4
# Labelled documents per language that the models and limits are fitted on.
SAMPLE_DOCS = 600
# Longer texts of the sample give this many windows of this many characters, spread evenly from start to end.
WINDOWS = 16
WINDOW_CHARS = 1_000
UNKNOWN = "und"
# Standard deviation of a letter's log probability, rounded up.
LETTER_SPREAD = 2.0
LETTERS = re.compile(r"[^\W\d_]+")
# Words whose scores a worker remembers.
ROOM = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def grams(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order: a number for the n-gram ending at each letter, and whether it stays in one word.

    ``text`` holds words between single spaces, and begins and ends with one.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    place = np.arange(len(codes))
    spaces = np.where(codes == 33, place, 0)
    before = np.concatenate([[0], np.maximum.accumulate(spaces)[:-1]])
    number, out = np.zeros(len(codes), np.uint64), []
    for n in range(1, ORDER + 1):
        shifted = np.concatenate([number[:1] * np.uint64(0), number[:-1]])
        number = (shifted + codes) * _STEP
        number ^= number >> np.uint64(29)
        out.append((number, (place > 0) & (place - before + 1 >= n)))
    return out


@dataclass
class LanguageModels:
    """Sorted n-gram numbers per order, with a column per language for its log probabilities."""

    languages: list[str]
    numbers: list[np.ndarray]
    scores: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: np.ndarray
    # Highest cross-entropy of a long text in each language.
    limits: np.ndarray | None = None

    def find(self, n: int, wanted: np.ndarray) -> np.ndarray:
        """Rows of n-gram numbers, or -1."""
        known = self.numbers[n]
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, at, -1)

    def letters(self, text: str) -> np.ndarray:
        """Log probability of each letter of ``text`` (see ``grams``) in each language."""
        found, fits = [], []
        for n, (number, inside) in enumerate(grams(text)):
            # The space before a word is a context, though it isn't scored there.
            found.append(np.where(inside | (n == 0), self.find(n, number), -1))
            fits.append(inside)
        score = np.empty((len(found[0]), len(self.languages)), np.float32)
        left, rest = np.arange(len(score)), 0.0
        for n in reversed(range(ORDER)):
            known = found[n][left] >= 0
            score[left[known]] = self.scores[n][found[n][left[known]]] + (rest[known] if n < ORDER - 1 else 0)
            left, rest = left[~known], rest[~known] if n < ORDER - 1 else np.zeros((int((~known).sum()), score.shape[1]))
            if n:
                context = found[n - 1][left - 1]
                seen = fits[n][left] & (context >= 0)
                rest[seen] += self.backoffs[n][context[seen]]
        score[left] = self.unseen + rest
        return score

    def words(self, words: Sequence[str]) -> np.ndarray:
        """Summed log probabilities of each word by language, and in the last column its letters."""
        runs = [LETTERS.findall(w.lower()) for w in words]
        sizes = np.array([sum(map(len, r)) + len(r) for r in runs], np.int64)
        out = np.zeros((len(words), len(self.languages) + 1))
        some = np.flatnonzero(sizes)
        if len(some):
            letters = self.letters(" " + " ".join(" ".join(r) for r in runs if r) + " ")[1:]
            ends = np.cumsum(sizes[some])
            out[some, :-1] = np.add.reduceat(letters, ends - sizes[some], axis=0)
            out[some, -1] = sizes[some]
        return out


def kneser_ney(samples: dict[str, list[str]]) -> LanguageModels:
    """Fit one model per language on its ``samples``."""
    languages = sorted(samples)
    size = len(languages)
    seen: list[list[np.ndarray]] = [[] for _ in range(ORDER)]
    for column, language in enumerate(languages):
        words = Counter(w for text in samples[language] for w in LETTERS.findall(text.lower()))
        text = " " + " ".join(words) + " "
        lengths = np.array([len(w) + 1 for w in words], np.int64)
        weight = np.concatenate([[0], np.repeat(np.fromiter(words.values(), np.int64, len(words)), lengths)]).astype(np.uint64)
        starts = np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32
        found = grams(text)
        for n, (number, inside) in enumerate(found):
            at = np.flatnonzero(inside)
            if n == 0:
                context = suffix = np.zeros(len(at), np.uint64)
            else:
                context, suffix = found[n - 1][0][at - 1], found[n - 1][0][at]
            first = starts[at - n] if n else np.zeros(len(at), bool)
            # One entry per n-gram of the language, with its weights summed.
            known, one, row = np.unique(number[at], return_index=True, return_inverse=True)
            total = np.bincount(row, weight[at], len(known)).astype(np.uint64)
            seen[n].append(np.stack([known, context[one], suffix[one], total, first[one].astype(np.uint64),
                                     np.full(len(known), column, np.uint64)]))
    numbers, counts, contexts, suffixes, begins = [], [], [], [], []
    for n in range(ORDER):
        number, context, suffix, weight, first, column = np.concatenate(seen[n], axis=1)
        known, at, row = np.unique(number, return_index=True, return_inverse=True)
        count = np.zeros((len(known), size))
        np.add.at(count, (row, column.astype(np.int64)), weight.astype(float))
        numbers.append(known)
        counts.append(count)
        begins.append(first[at].astype(bool))
        contexts.append(np.searchsorted(numbers[n - 1], context[at]) if n else np.zeros(len(known), np.int64))
        suffixes.append(np.searchsorted(numbers[n - 1], suffix[at]) if n else np.zeros(len(known), np.int64))
    for n in range(ORDER - 1):  # shorter n-grams count the letters seen before them
        different = np.zeros_like(counts[n])
        np.add.at(different, suffixes[n + 1], counts[n + 1] > 0)
        counts[n] = np.where(begins[n][:, None] | (different == 0), counts[n], different)
    scores, backoffs = [], []
    lower, alphabet = np.full((1, size), 1 / (len(numbers[0]) + 1)), len(numbers[0]) + 1
    for n in range(ORDER):
        count = counts[n]
        once, twice = (count == 1).sum(axis=0), (count == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        total, kinds = np.zeros((len(lower), size)), np.zeros((len(lower), size))
        np.add.at(total, contexts[n], count)
        np.add.at(kinds, contexts[n], count > 0)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1e-9), 1.0)
        own = np.maximum(count - discount, 0) / np.maximum(total[contexts[n]], 1e-9)
        lower = own + rest[contexts[n]] * lower[suffixes[n]]
        scores.append(np.log(lower))
        backoffs.append(np.log(rest))
    return LanguageModels(languages, numbers, scores, backoffs, backoffs[0][0] - np.log(alphabet))


class TextScorer:
    """Scores whole texts, remembering the words it has met."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.rows: dict[str, int] = {}
        self.table = np.zeros((ROOM, len(models.languages) + 1), np.float32)

    def total(self, text: str) -> np.ndarray:
        """Summed log probabilities by language, and the number of letters and word ends."""
        words = text.split(" ")
        at = list(map(self.rows.get, words))
        total = np.zeros(self.table.shape[1])
        if None in at:
            # Marks don't count, so a word is known with and without them.
            new = [w.rstrip(END_MARKS) for w, row in zip(words, at) if row is None]
            at = [row for row in at if row is not None]
            again = list(map(self.rows.get, new))
            at += [row for row in again if row is not None]
            new = [w for w, row in zip(new, again) if row is None]
            for k in range(0, len(new), 20_000):
                some = new[k:k + 20_000]
                scored = self.models.words(some)
                total += scored.sum(axis=0)
                kept = {w: k for k, w in enumerate(some) if len(w) < 40} if len(self.rows) < ROOM - len(some) else {}
                self.table[len(self.rows):len(self.rows) + len(kept)] = scored[list(kept.values())]
                self.rows.update(zip(kept, range(len(self.rows), len(self.rows) + len(kept))))
        return total + self.table[np.array(at, np.int64)].sum(axis=0, dtype=float)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, share of its probability among all languages, rejected?)."""
        total = self.total(text or "")
        if not total[-1]:
            return UNKNOWN, 0.0, True
        best = int(np.argmax(total[:-1]))
        entropy = -total[best] / total[-1]
        m = self.models
        # The mean over few letters strays further.
        far = m.limits is not None and entropy > m.limits[best] + LETTER_SPREAD / np.sqrt(total[-1])
        return m.languages[best], float(1 / np.exp(total[:-1] - total[best]).sum()), bool(far)


def spread_windows(text: str) -> F.Column:
    """The text column itself, or ``WINDOWS`` windows from all over it if it is longer than they are."""
    beyond = F.char_length(text) - WINDOW_CHARS
    windows = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS - 1)), lambda k: F.substring(
        F.col(text), (F.floor(k * beyond / (WINDOWS - 1)) + 1).cast("int"), F.lit(WINDOW_CHARS)))
    return F.when(beyond > (WINDOWS - 1) * WINDOW_CHARS, F.array_join(windows, " ")).otherwise(F.col(text))


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModels | None:
    """Fit models on ``labelled`` (doc_id, text, lang), about ``sample_docs`` documents per language.

    Documents are drawn by a hash of their id; a language with fewer gives
    all.  Of a very long one only windows are read (``spread_windows``), so
    the sample is bounded in size as well.  Every fifth is held back to set the limits for rejection; a language
    with fewer than five has none to spare, and rejects only what fits no
    better than random letters.  Rows without text or language aren't used.
    None if nothing is left.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()  # one number per language
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], sample_docs / row["count"])])
    draw = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = labelled.where(draw < F.element_at(share, F.col("lang"))).select(
        "lang", "doc_id", spread_windows("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for lang, _, text in sorted(drawn.collect(), key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2])):
        if LETTERS.search(text):
            texts.setdefault(lang, []).append(text)
    if not texts:
        return None
    models = kneser_ney({lang: [t for k, t in enumerate(own) if k % 5 or len(own) < 5] for lang, own in texts.items()})
    scorer = TextScorer(models)
    totals = {lang: np.array([scorer.total(t) for t in own[::5]]) for lang, own in texts.items()}
    entropy = {lang: -t[:, :-1] / t[:, -1:] for lang, t in totals.items()}
    models.limits = np.full(len(texts), np.log(len(models.numbers[0]) + 1))
    typical, strays = {}, 0.0
    for k, lang in enumerate(models.languages):
        # Texts that fit another language better may be labelled wrongly.
        own = entropy[lang][entropy[lang].argmin(axis=1) == k, k]
        if len(texts[lang]) >= 5 and len(own):
            typical[k] = np.median(own)
            strays = max(strays, own.max() - typical[k])
    for k, entropy_of_most in typical.items():
        models.limits[k] = entropy_of_most + strays
    return models


def identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``.

    Only ``text`` is read.  Texts that are null or hold no letter get
    ``und``, score 0, and are rejected, as is everything without models.
    Columns of those names are replaced; all others pass unchanged.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(models) if models else None
        for batch in batches:
            found = [scorer.identify(t.as_py()) if scorer else (UNKNOWN, 0.0, True) for t in batch["text"]]
            columns = list(zip(*found)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_())))],
                names=[*batch.schema.names, "lang_pred", "lang_score", "lang_rejected"])

    return docs.mapInArrow(identify, T.StructType([
        *docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
        T.StructField("lang_rejected", T.BooleanType())]))
