"""Group spelling variants: words one letter apart, and the common form behind them.

All words form a trie, kept as a table of edges.  A frontier of states
(word, position, node, one edit made) is joined with that table level by level; a
state that ends at a leaf has found a neighbour.  Chains without branches
are one edge each, so long words take few levels.

Two words one edit apart agree up to the edit and behind it, so one of the two
parts is at least half of the longer word.  Words are therefore entered both forwards
and backwards, and edits are tried in the second half only, where a trie has
few branches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.stored import stored

# Latin letters with their accents.
LETTERS = "A-Za-zÀ-ÿ"
# Ends every spelling, so that a word inside another one has a leaf of its own.
END = "."
# Prefixes are numbered by a rolling hash, modulo a prime that fits a long.
HASH_PRIME = (1 << 61) - 1
HASH_BASES = {False: 911382323, True: 972663749}


def counted_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of the words with ``least_letters`` or more that occur ``least_count`` times or more.

    Words are the longest runs of Latin letters in whole texts, with A-Z in
    lower case; null texts have none.  Other columns are not read.
    """
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                found.update(pattern.findall((text or b"").lower().decode("utf-8", "replace")))
            yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    words = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def prefixes(words: DataFrame) -> DataFrame:
    """(word, backwards, depth, node, next) for every prefix of at least half of each spelling.

    ``node`` is the prefix's hash and ``next`` the letter behind it.
    """
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sides, depths, nodes, letters = [], [], [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                for backwards, base in HASH_BASES.items():
                    spelled = word[::-1] if backwards else word
                    hashes = list(accumulate(map(ord, spelled), lambda h, c: (h * base + c) % HASH_PRIME, initial=int(backwards)))
                    half = len(word) // 2
                    n = len(word) + 1 - half
                    rows.extend([row] * n)
                    sides.extend([backwards] * n)
                    depths.extend(range(half, len(word) + 1))
                    nodes.extend(hashes[half:])
                    letters.extend(spelled[half:] + END)
            yield pa.record_batch([batch.column("word").take(pa.array(rows, pa.int64())), pa.array(sides), pa.array(depths, pa.int32()),
                                   pa.array(nodes, pa.int64()), pa.array(letters)], names=["word", "backwards", "depth", "node", "next"])

    return words.select("word").mapInArrow(walk, "word string, backwards boolean, depth int, node long, next string")


def trie_stops(words: DataFrame) -> DataFrame:
    """Those :func:`prefixes` where the trie branches, with the depth of each word's next one."""
    steps = stored(prefixes(words), "prefixes")
    branches = steps.groupBy("node").agg(F.min("next").alias("least"), F.max("next").alias("most")).where("least <> most")
    stops = steps.join(branches.select("node"), "node", "left_semi")
    per_word = stops.groupBy("word", "backwards").agg(F.array_sort(F.collect_list(F.struct("depth", "node", "next"))).alias("stops"))
    return per_word.select("word", "backwards", F.posexplode("stops").alias("k", "stop"), "stops").select(
        "word", "backwards", "stop.*", F.expr("try_element_at(stops, k + 2)").alias("then"))


def spelling() -> F.Column:
    """The word as it is entered in the trie, with its end mark."""
    return F.concat(F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")), F.lit(END))


def trie_edges(stops: DataFrame) -> DataFrame:
    """(node, next, label, child, leaf): each branch down to the next one, or to the ``leaf`` word."""
    length = F.when(F.col("then").isNull(), F.length("word") + 1).otherwise(F.col("then.depth")) - F.col("depth")
    edges = stops.select("node", "next", F.substring(spelling(), F.col("depth") + 1, length).alias("label"),
                         F.col("then.node").alias("child"), F.when(F.col("then").isNull(), F.col("word")).alias("leaf"))
    return edges.groupBy("node", "next").agg(F.min(F.struct("label", "child", "leaf")).alias("edge")).select("node", "next", "edge.*")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of ``words`` one inserted, deleted or replaced letter apart, both ways round."""
    stops = stored(trie_stops(words), "branches")
    edges = stored(trie_edges(stops), "edges")
    # The one edit: another branch than the word's own, taken instead of its letter or of skipping it.
    own = stops.where(F.col("next") != END).select("word", "backwards", "depth", "node", F.col("next").alias("own"))
    turned = own.join(edges, "node").where(F.col("next") != F.col("own")).withColumn("spelled", spelling())
    tried = turned.withColumn("replaced", F.explode(F.array(F.lit(True), F.lit(False))))
    replaced = F.col("replaced")
    label = F.when(replaced, F.substring("label", F.lit(2), F.length("label"))).otherwise(F.col("label"))
    fits = ~(replaced & (F.col("next") == END)) & (F.substring("spelled", F.col("depth") + 2, F.length(label)) == label)
    reached = F.col("depth") + 1 + F.length(label)
    states = tried.where(fits).select("word", "backwards", reached.alias("position"), F.col("child").alias("node"), "leaf")
    found = []
    while True:
        states = stored(states, "frontier")
        found.append(states.where("leaf is not null").select("word", F.col("leaf").alias("near")))
        open_states = states.where("leaf is null")
        if open_states.isEmpty():
            break
        letter = F.substring(spelling(), F.col("position") + 1, F.lit(1))
        ahead = open_states.select("word", "backwards", "position", "node", letter.alias("next")).join(edges, ["node", "next"])
        states = ahead.where(F.substring(spelling(), F.col("position") + 1, F.length("label")) == F.col("label")).select(
            "word", "backwards", (F.col("position") + F.length("label")).alias("position"), F.col("child").alias("node"), "leaf")
    one_way = found[0]
    for more in found[1:]:
        one_way = one_way.union(more)
    # A shorter word is found from the longer one; equal hashes of other prefixes are sorted out by the real distance.
    real = one_way.where(F.levenshtein("word", "near", 1) == 1)
    return real.union(real.select("near", "word")).distinct()


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``words`` (word, n) with their near words' count, their usual form and the root behind it.

    ``form`` is the most frequent near word, ties to the smallest in
    code-point order, if it occurs at least ``ratio`` (2 or more) times as
    often; ``form_n`` is its count.  ``root`` is what following forms to the
    last one gives.  Words are unique and not null; none give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_words(words).join(words.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    usual = F.col("near_n") >= ratio * F.col("n")
    rows = words.join(best, "word", "left").withColumn("near_n", -F.col("best.rarity")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, F.col("near_n")).alias("form_n"))
    rows = stored(rows, "forms")
    # Counts grow by the ratio with each form, which bounds a chain; every join doubles the part followed.
    chains = rows.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio)))):
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        chains = stored(chains.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return rows.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
