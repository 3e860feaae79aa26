"""Target sampling, shared lines and spelling variants: against plain versions and odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from citelens.llm import common_lines, spelling, target_sampling, word_features

DOCS = "doc_id long, text string, rank string, keep string, lines string"


def docs_of(spark, texts):
    return spark.createDataFrame([(k, t, "x", "y", "z") for k, t in enumerate(texts)], DOCS)


def test_composed_checksums_equal_those_of_whole_runs():
    texts = ["", "one", "Zwei  drei-vier!", "ÄÖ x9 " + "w" * 300 + " one one", "a b c d e"]
    automaton = word_features.WordAutomaton()
    for _ in range(3):  # unknown, then known words
        checksums, lengths, counts = automaton.scan([t.encode() for t in texts])
        runs, places = word_features.run_checksums(checksums, lengths, counts, 3)
        want = Counter()
        for k, t in enumerate(texts):
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
            want.update((zlib.crc32(" ".join(words[i:i + n]).encode()), k) for n in (1, 2, 3) for i in range(len(words) - n + 1))
        assert Counter(zip(runs.tolist(), places.tolist())) == want


def test_a_full_automaton_still_hashes_new_words():
    automaton = word_features.WordAutomaton(room=3)
    for text in (b"a b c", b"d e f a", b"g a h b"):
        checksums, _, counts = automaton.scan([text])
        assert checksums.tolist() == [zlib.crc32(w) for w in text.split()] and counts.tolist() == [len(text.split())]


def test_documents_like_the_target_are_drawn(spark):
    rng = random.Random(1)
    own = {True: ["river", "stone", "birch", "heron"], False: ["ledger", "profit", "audit", "bond"]}
    texts = [" ".join(rng.choices(own[k % 4 == 0], k=40)) for k in range(400)] + [None, "", "..", "river"]
    docs = docs_of(spark, texts)
    target = spark.createDataFrame([(" ".join(own[True]),), (None,)], "text string")
    found = {r.doc_id: r for r in target_sampling.draw_like_target(docs, target).collect()}
    drawn = sorted((r for r in found.values() if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 41))
    assert [(-r.score, r.doc_id) for r in drawn] == sorted((-r.score, r.doc_id) for r in found.values() if r.n_features >= 20)[:40]
    assert sum(r.doc_id % 4 == 0 for r in drawn) > 20  # a quarter of all documents are like the target
    assert [tuple(found[k])[1:3] for k in (400, 401, 402)] == [(0, 0)] * 3 and found[403]["rank"] is None
    pairs = target_sampling.draw_like_target(docs, target.limit(0), longest=2).where("doc_id = 0").first()
    assert pairs.n_features == 79
    assert target_sampling.draw_like_target(docs.limit(0), target).count() == 0


def test_shared_lines_go_everywhere(spark):
    rng = random.Random(3)
    lines = [f"line {k}" for k in range(60)] + ["", "  ", "Ä", "ä"]
    texts = ["\n".join(rng.choice([" {} ", "{}\r", "{}"]).format(rng.choice([str.upper, str])(rng.choice(lines[:rng.choice([4, 64])])))
                       for _ in range(rng.randint(0, 40))) for _ in range(120)] + [None, "", "one"]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))

    in_docs = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    for least_docs, least_length in ((10, 1), (40, 1), (2, 7)):
        found = {r.doc_id: r for r in common_lines.without_common_lines(
            docs_of(spark, texts), least_docs=least_docs, least_length=least_length).collect()}
        for k, text in enumerate(texts):
            kept = [x for x in (text or "").split("\n") if len(key(x)) < least_length or in_docs[key(x)] < least_docs]
            assert found[k].text == (None if text is None else "\n".join(kept))
            assert (found[k].n_lines, found[k].n_dropped) == ((text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(kept))
            assert (found[k].keep, found[k].lines) == ("y", "z")


def test_a_line_of_most_documents_is_spread_and_still_counted(spark):
    shared = docs_of(spark, [f"all of us\nown {k}" for k in range(500)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for least_docs in (10, 200, 500, 501):
            dropped = common_lines.without_common_lines(shared, least_docs=least_docs).groupBy("n_dropped").count().collect()
            assert [tuple(r) for r in dropped] == [(int(least_docs <= 500), 500)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_copies_of_a_row_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 12 + [(None, f"c\n{k}") for k in range(10)], "doc_id long, text string")
    found = common_lines.without_common_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in found) == [(0, 1)] * 10 + [(1, 0)] * 12
    assert common_lines.without_common_lines(docs.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


@pytest.mark.parametrize("letters, size", [("ab", 9), ("abcé", 8)])
def test_near_words_match_all_pairs(spark, letters, size):
    rng = random.Random(size)
    words = {"".join(rng.choices(letters, k=rng.randint(7, size))) for _ in range(250)}
    long = "".join(rng.choices("xyz", k=5000))
    words |= {long, long[:2500] + long[2501:], long[:-1], long + "q"}
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {tuple(r) for r in found.collect()} == {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)}


def test_forms_lead_to_the_root(spark):
    counts = {"colourful": 2000, "colorful": 150, "colorfull": 12, "colorfuul": 1, "separate": 20, "seperate": 3, "unrelated": 5}
    rows = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows == {
        "colourful": (None, "colourful", 2000, 1, None), "colorful": ("colourful", "colourful", 150, 3, 2000),
        "colorfull": ("colorful", "colourful", 12, 2, 150) , "colorfuul": ("colorful", "colourful", 1, 2, 150),
        "separate": (None, "separate", 20, 1, None), "seperate": (None, "seperate", 3, 1, None),
        "unrelated": (None, "unrelated", 5, 0, None)}


def test_counted_words_and_odd_texts(spark):
    texts = ["Straße STRASSEN strassen", None, "", "short", "Übermut übermut überMUT x" + "y" * 9, "12 ¿?"]
    found = {tuple(r) for r in spelling.counted_words(docs_of(spark, texts)).collect()}
    assert found == {("strassen", 2), ("übermut", 2)}
    none = spelling.counted_words(docs_of(spark, texts).limit(0))
    assert spelling.spelling_variants(none).count() == 0


def test_bitmaps_keep_what_lies_behind_them():
    keep = common_lines.keep_bitmap.func(common_lines.pd.Series([np.array([1, 3])]))[0]
    assert common_lines.kept_lines(b"0\n1\n2\n3\n4\n5\n6\n7\n8\n9", keep) == [b"0", b"2", *(b"%d" % k for k in range(4, 10))]
