"""Language models, near copies, personal data, page text: against plain versions and odd rows."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from citelens.llm import language, main_text, near_copies, personal_data
from citelens.llm.char_tagger import CharTagger

DOCS = "doc_id long, text string, lang string, lang_pred string, kept string"


def words(seed: int, n: int, letters: str = "aeiourstln") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n))


def test_language_models_tell_languages_apart_and_reject_the_rest(spark):
    rows = [(k, words(k, 60, "aeiourstln" if k % 2 else "ykqzhwgöäü"), "one" if k % 2 else "two", "x", None) for k in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    models = language.fit_languages(docs.where("doc_id < 40"))
    odd = spark.createDataFrame([(100, None, None, None, None), (101, "12 !!", None, None, None), (102, "", None, None, None),
                                 (103, "жбф щшц " * 40, None, None, None), (None, rows[1][1], None, None, None)], DOCS)
    found = {r.doc_id: r for r in language.identified(docs.where("doc_id >= 40").union(odd), models).collect()}
    assert all(found[k].lang_pred == ("one" if k % 2 else "two") and not found[k].lang_rejected for k in range(40, 60))
    assert [found[k].lang_pred for k in (100, 101, 102)] == ["und"] * 3
    assert found[103].lang_rejected and found[103].lang_pred in ("one", "two")
    assert found[None].lang_pred == "one"
    assert language.identified(docs.limit(0), language.fit_languages(docs.limit(0))).count() == 0


def test_an_unknown_language_in_the_same_letters_is_rejected(spark):
    rows = []
    for k in range(180):
        own = words(1000 + k % 3, 150).split()
        rows.append((k, " ".join(random.Random(k).choices(own, k=60)), ("one", "two", None)[k % 3], None, None))
    docs = spark.createDataFrame(rows, DOCS)
    models = language.fit_languages(docs.where("doc_id < 120"))
    found = language.identified(docs.where("doc_id >= 120"), models).collect()
    assert [r.lang_rejected for r in found] == [r.lang is None for r in found]


def test_long_texts_are_sampled_from_start_to_end(spark):
    most = language.WINDOWS * language.WINDOW_CHARS
    texts = ["short", "x" * most, "".join(f"{k:09} " for k in range(50_000)), None]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = [r.sample for r in table.select("doc_id", language.spread_windows("text").alias("sample")).orderBy("doc_id").collect()]
    assert found[:2] == texts[:2] and found[3] is None
    assert len(found[2]) == most + language.WINDOWS - 1
    assert found[2].startswith("000000000 ") and found[2].endswith("000049999 ") and " 0000266" in found[2]


def test_near_copies_match_all_pairs(spark):
    rng, texts = random.Random(4), [None, "", " \n", "Two words", "two  WORDS", "x"]
    for family in range(12):
        base = words(family, 80).split()
        for _ in range(rng.choice([1, 2, 30])):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = "other"
            texts.append(" ".join(own))
    docs = spark.createDataFrame([(k, t, None, None, "clash") for k, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in near_copies.near_copies(docs, percent=85).collect()}
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(sets)))
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert [found[k].component_id for k in range(len(sets))] == least
    assert [found[k].n_shingles for k in range(len(sets))] == [len(s) for s in sets]
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_copies_near_the_original_only_stay_with_it(spark, monkeypatch):
    base, texts = words(1, 400).split(), []
    for k in range(500):  # each copy has edits of its own: 0.89 to the original, 0.79 to the others
        own = list(base)
        for place in random.Random(k).sample(range(5, 395, 6), 5):
            own[place] = f"edit{k}"
        texts.append(" ".join(own))
    texts.insert(250, " ".join(base))
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], DOCS)
    for block in (near_copies.BLOCK_SHINGLES, 200_000):
        monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
        assert {r.component_id for r in near_copies.near_copies(docs, percent=85).collect()} == {0}


def test_overlaps_match_set_intersections():
    rng = random.Random(5)
    sets = [{rng.randrange(30) if rng.random() < 0.5 else rng.randrange(2000) for _ in range(rng.randint(0, 60))} for _ in range(150)]
    found = near_copies.overlaps([near_copies.np.array(sorted(s), "uint64") for s in sets])
    assert all(found[a, b] == len(sets[a] & sets[b]) for b in range(150) for a in range(b))


def test_patterns_match_plain_expressions():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(2)
    parts = ["1", "2", "55", "4111111111111111", ".", "@", "a", "b.c", " ", "-", "+1", "(", "é", "x@y.z"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 22)))
        want = [(kind, m.start(), m.end()) for kind, p in plain.items() for m in re.finditer(p, text)
                if kind == "email" or personal_data.plausible(kind, m[0])]
        assert personal_data.pattern_spans(text) == want


def test_personal_data_is_masked_and_the_rest_kept(spark):
    # Made up for the test: no real addresses or numbers.
    lines = [f"{words(k, 9)} {p} {words(k + 99, 9)}" for k in range(30) for p in
             (f"u{k}.x@mail{k}.example.com", f"+1 (555) 555-{1000 + k}", f"10.{k}.3.4", "4111 1111 1111 1111", "version 2.0")]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(lines)] + [(None, None, "x", "y", "z")], DOCS)
    tagger = personal_data.fit_tagger(docs, steps=20)
    rows = {r.doc_id: r for r in personal_data.masked(docs, tagger).collect()}
    for k, line in enumerate(lines):
        kind = ("email", "phone", "ip", "card", None)[k % 5]
        assert (f"[{kind}]" in rows[k].text) if kind else rows[k].text == line
    assert tuple(rows[None]) == (None, None, "x", "y", "z")
    counts = personal_data.found_personal_data(docs, None).groupBy().sum("n_email", "n_ip", "n_card", "n_phone").first()
    assert tuple(counts) == (30, 30, 30, 30)
    assert personal_data.fit_tagger(docs.limit(0)) is None


def test_looking_for_personal_data_takes_little_memory():
    # Made up for the test: no real numbers.
    texts = [f"{words(k, 300)} +1 555 555 {1000 + k} {words(k + 1, 300)}" for k in range(20)] * 100
    tagger = CharTagger(129, 5)
    tagger.weights["bias"][0] = 50  # finds nothing
    tracemalloc.start()
    personal_data.personal_spans(texts, tagger)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    docs = pa.RecordBatch.from_pydict({"doc_id": range(len(texts) + 1), "text": [None, *texts]})
    parts = list(personal_data.small_parts([docs, docs.slice(0, 0), docs.slice(7)]))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([docs, docs.slice(7)]))
    assert max(part["text"].nbytes for part in parts) < 1.1 * personal_data.TEXT_AT_ONCE


def test_the_tagger_finds_disguised_forms_whole(spark):
    # Made up for the test: no real addresses or numbers.
    def line(k):
        host = ".".join(words(k + n, 1) for n in range(1 + k % 7))
        found = (f"{words(k, 1)}.{k}@{host}.example.org", f"+1 (555) 555-{1000 + k}", f"{k} of {k + 7} @ once")[k % 3]
        return f"{words(k, 12)} {found} {words(k + 99, 12)}"

    docs = spark.createDataFrame([(k, line(k), None, None, None) for k in range(900)], DOCS)
    tagger = personal_data.fit_tagger(docs)
    wanted = found = extra = 0
    for k in range(2000, 2300):
        text, spans = personal_data.disguised(line(k), personal_data.pattern_spans(line(k)))
        ((_, everything),) = personal_data.personal_spans([text], tagger)
        wanted += len(spans)
        found += len(set(spans) & set(everything))
        extra += len(set(everything) - set(spans))
    assert wanted == 200 and found >= 180 and extra <= 10, (found, extra)


class EverythingFound:
    """Stands for a tagger that takes every letter, digit and mark between two brackets for an address."""

    weights = {"next": np.zeros((5, 5))}

    def emissions(self, x):
        scores = np.zeros((*x.shape, 5))
        inside = (x != ord(" ")) & (x != 0)
        scores[..., 1] = np.where(inside, 1, -1)
        return scores, ()

    path = CharTagger.path


def test_long_spans_are_read_to_their_end():
    long = "a" * 700 + "@" + "b" * 900 + ".c"
    for text in (f"x {long} y", long, f"{long} 5 {long}"):
        (spans,) = personal_data.tagged_spans([text], EverythingFound())
        assert {text[a:b] for _, a, b in spans} >= {long} and all(text[a:b] in (long, "5", "x", "y") for _, a, b in spans)


def test_training_windows_come_from_the_whole_text():
    text = " ".join(f"{words(k, 20)} {k}" for k in range(300)) + " last@example.org"
    found = [codes for codes, _ in personal_data.training_windows(text, 40)]
    codes = personal_data.character_codes(text)
    places = {personal_data.cut(codes, start).astype(np.uint8).tobytes(): start for start in personal_data.windows(text)}
    starts = [places[own] for own in found if own in places]
    assert 20 <= len(starts) <= 80 and min(starts) < 0.1 * len(text) and max(starts) > 0.9 * len(text)


PAGE = """<html><head><title>t</title><script>var t="</p>";</script></head><body><header>Site</header><nav><a>Home</a></nav>
<div class="ad">Buy this now</div><article><h1>A &amp; B</h1><p><b>one  two<br><p>three&nbsp;<i>fo</i>ur</p>{}</article>
<div id="comments"><p>Nice post, thank you all for it</p></div><footer>&copy; x</footer></body></html>"""


def test_main_text_is_the_article(spark):
    pages = spark.createDataFrame([(1, "u", PAGE.format("<p>end")), (2, None, None), (3, "v", ""), (None, "w", "a < b <p>c")],
                                  "page_id long, url string, html string")
    costs = main_text.fit_tag_costs(pages)
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.main_texts(pages, costs).collect()}
    assert found == {1: ("A & B\none two\nthree four\nend", 28), 2: ("", 0), 3: ("", 0), None: ("a < b\nc", 7)}
    long = main_text.main_text(PAGE.format("<p>word</p>" * 20_000), costs)
    assert long.count("\nword") == 20_000


@pytest.mark.parametrize("frame", ['div class="site-content has-sidebar"', 'div class="layout no-sidebar"', 'div class="widget"', "form"])
def test_the_frame_around_an_article_is_kept(frame):
    page = PAGE.format("<p>end").replace("<article>", f"<{frame}><article>").replace("</article>", f"</article></{frame.split()[0]}>")
    costs = main_text.tag_costs(main_text.kind_counts([PAGE]))
    assert main_text.main_text(page, costs) == "A & B\none two\nthree four\nend"


@pytest.mark.parametrize("name", ["search", "comments", "share"])
def test_headings_named_like_furniture_are_kept(name):
    page = PAGE.format(f'<h2 id="{name}">About {name}</h2><p>more <span class="{name}">words</span></p><div class="{name}">gone</div>')
    text = main_text.main_text(page, main_text.tag_costs(main_text.kind_counts([PAGE])))
    assert text == f"A & B\none two\nthree four\nAbout {name}\nmore words"


def test_tag_costs_find_the_text_of_pages_without_an_article_element():
    def page(k, article):
        menu = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in words(k, 30).split())
        body = "".join(f"<p>{words(k * 50 + n, 25)} <a>{words(n, 2)}</a> {words(k + n, 20)}</p>" for n in range(6))
        return f"<html><body><div class='top-list'><ul>{menu}</ul></div><{article}><h1>{words(k, 5)}</h1>{body}</{article}>" \
               f"<div class='more-list'><ul>{menu}</ul></div></body></html>"

    costs = main_text.tag_costs(main_text.kind_counts([page(k, "article") for k in range(20)]))
    for k in range(20, 30):
        assert main_text.main_text(page(k, "div"), costs) == main_text.main_text(page(k, "article"), costs) != ""


@pytest.mark.parametrize("digits, good", [("4111111111111111", True), ("4111111111111112", False)])
def test_luhn(digits, good):
    assert personal_data.passes_luhn(digits) == good
