import datetime as dt

import pyarrow as pa
import pytest

from citelens.functions.html import parse_html
from citelens.operators import articles, ids, pages

PAGES = "fetch_id long, url string, status int, fetched_at timestamp, subject string, year int, html string"
T0 = dt.datetime(2024, 1, 1)


def card(i, summary=True, authors=True, open_access=False, volume=True):
    parts = [f'<article class="u-full-height c-card c-card--flush"><h3 class="c-card__title">',
             f'<a href="/articles/a{i}" class="c-card__link u-link-inherit"> Title &amp; {i} </a></h3>']
    if summary:
        parts.append(f'<div class="c-card__summary"><p>Summary {i}</div>')
    if authors:
        parts.append('<ul class="c-author-list c-author-list--compact c-author-list--truncated">'
                     '<li><span itemprop="name">Zoë Ñ</span></li><li><span itemprop="name">B</span></li></ul>')
    parts.append('<span class="c-meta__type">Article</span>')
    if open_access:
        parts.append('<span class="u-color-open-access">Open Access</span>')
    parts.append('<time itemprop="datePublished" datetime="2020-01-02">02 Jan 2020</time>'
                 '<div class="c-meta__item c-meta__item--block-at-lg u-text-bold">Journal J</div>')
    if volume:
        parts.append('<div class="c-meta__item c-meta__item--block-at-lg">Volume 3, P1</div>')
    parts.append("</article>")
    return "".join(parts)


def listing_html(n):
    return "<html><body><header>Site</header>" + "".join(card(i, summary=i % 2 == 0, authors=i != 1,
                                                               open_access=i == 2, volume=i != 3)
                                                          for i in range(n)) + "</body></html>"


ARTICLE = """<html><body><header class="c-header">Site</header><article><header>
<li data-test="article-category">Letter</li>
<li class="c-bibliographic-information__list-item">Published: <time datetime="2019-01-01">x</time></li>
<h1 class="c-article-title">A <i>rare</i> title</h1>
<a data-test="author-name" href="#1">Ann One</a><a data-test="author-name" href="#2">Bo Two</a>
<p class="c-article-info-details"><a data-test="journal-link" href="/j">Journal J</a>
<b data-test="journal-volume"><span>Volume</span> 42</b>
<span data-test="article-number">77</span> (<span data-test="article-publication-year">2020</span>)
<div class="bar"><p class="c-article-metrics-bar__count">1234 <span>Accesses</span></p>
<p class="c-article-metrics-bar__count">5 <span>Citations</span></p></div>
</header>
<section aria-labelledby="Abs1"><div class="c-article-section__content"><p>Abstract &lt;one&gt;<sup>2</sup> end</p></div></section>
<section aria-labelledby="Bib1"><ol>
<li class="c-article-references__item"><p class="c-article-references__text">Ref one.
<p class="c-article-references__links"><a href="A1">Article</a> <a href="C1">CAS</a> <a href="G1"> Google Scholar</a> <a href="A2">Article</a></li>
<li class="c-article-references__item"><p class="c-article-references__text">Ref two.</p></li>
</ol></section>
<ul><li class="c-bibliographic-information__list-item">Received <time datetime="2018-01-01">r</time></li>
<li class="c-bibliographic-information__list-item">Published: <time datetime="2020-03-04">p</time></li></ul>
<div id="further-reading-section"><ul>
<li class="c-article-further-reading__item"><h3 class="c-article-further-reading__title"><a href="L1"> Cite one </a></h3>
<ul class="c-author-list"><li>X</li><li>Y</li></ul><p class="c-article-further-reading__journal-title">J (2024)</p></li>
</ul></div>
</article></body></html>"""


def page_rows():
    # Made-up fetches: two listing pages (one fetched twice), article pages, a cited-by page.
    return [
        (1, "https://j.example.org/subjects/cancer/articles?year=2020", 200, T0, "cancer", 2020, listing_html(12)),
        (2, "https://j.example.org/subjects/cancer/articles?year=2020", 200, T0, "cancer", 2020, listing_html(2)),
        (3, "https://j.example.org/subjects/biophysics/articles?year=2019", 503, T0, "biophysics", 2019, ""),
        (4, "https://j.example.org/subjects/ocean-sciences/articles?year=2019", 200, T0, "ocean-sciences", 2019,
         listing_html(1)),
        (10, "https://j.example.org/articles/a0", 200, T0, None, None, ARTICLE),
        (11, "https://j.example.org/articles/a0", 200, T0 + dt.timedelta(days=1), None, None, ARTICLE),
        (12, "https://j.example.org/articles/a1", 200, T0, None, None, "<html><header>only one</header></html>"),
        (13, "https://j.example.org/articles/a2", 500, T0, None, None, None),
        (14, "https://j.example.org/articles/a3", 200, T0, None, None,
         ARTICLE.replace("Published", "Issued")),
        (20, "https://records.example.net/citedby?eid=77", 200, T0, None, None,
         '<span id="pageTitleHeader">\n 1,234 documents</span>'),
        (21, "https://records.example.net/citedby?eid=78", 200, T0, None, None, "<p>none</p>"),
    ]


def fetches(spark):
    return spark.createDataFrame(page_rows(), PAGES)


def test_tree_handles_unclosed_and_void_tags():
    root = parse_html("<div><p class='a'>one<br>two<div>three</div><ul><li>x<li>y</ul></div>")
    p = root.find("p", "a")
    assert p.text() == "onetwo"
    assert [li.text() for li in root.find_all("li")] == ["x", "y"]


def test_listing_cards(spark):
    cards = pages.listing_cards(fetches(spark)).where("fetch_id = 1").orderBy("pos").collect()
    assert [c.pos for c in cards] == list(range(10))
    c0, c1, c2, c3 = cards[:4]
    assert c0.title == "Title & 0" and c0.link == "https://j.example.org/articles/a0"
    assert c0.summary == "Summary 0" and c1.summary == ""
    assert c0.authors == ["Zoë Ñ", "B"] and c1.authors == [""]
    assert (c2.open_access, c0.open_access) == ("Open Access", "")
    assert c0.journal == "Journal J" and c0.volume_pages == "Volume 3, P1" and c3.volume_pages == ""


@pytest.mark.parametrize("job, subject, html", [
    (pages.article_details, None, ARTICLE), (pages.listing_cards, "cancer", listing_html(1))])
def test_rows_of_a_large_batch_are_handed_on_in_parts(spark, monkeypatch, job, subject, html):
    # Made-up pages, 12 million characters in one batch: no more than some 4 million may be waiting at a time.
    df = fetches(spark)
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, stage, schema: stage)
    stage = job(df)
    page = {"fetch_id": 0, "url": "https://j.example.org/articles/a0", "fetched_at": T0, "subject": subject, "year": 2020,
            "html": html + "x" * 100_000}
    parts = list(stage(iter([pa.RecordBatch.from_pylist([page | {"fetch_id": i} for i in range(120)])])))
    assert [i for part in parts for i in part["fetch_id"].to_pylist()] == list(range(120))
    assert max(part.num_rows for part in parts) <= 50


def test_article_details(spark):
    d = {r.fetch_id: r for r in pages.article_details(fetches(spark)).collect()}
    assert set(d) == {10, 11, 12, 14}
    assert d[12].n_headers == 1 and d[12].title is None
    a = d[10]
    assert (a.title, a.category, a.authors) == ("Araretitle", "Letter", ["Ann One", "Bo Two"])
    assert (a.journal, a.volume, a.article_number, a.publication_year) == ("Journal J", "42", "77", "2020")
    assert (a.accesses, a.altmetric) == ("1234", "5")
    assert a.abstract == "Abstract <one>2end"
    r0, r1 = a.references
    assert r0.details == "Ref one." and (r0.article_link, r0.cas_link, r0.scholar_link) == ("A2", "C1", "G1")
    assert r1.article_link is None
    assert a.published_datetime == "2020-03-04"
    (w,) = a.cited_by
    assert (w.title, w.link, w.authors, w.journal) == ("Cite one", "L1", ["X", "Y"], "J (2024)")
    assert d[14].published_datetime is None


def test_cited_by_counts(spark):
    got = {r.record_id: r.citation_count for r in pages.cited_by_counts(fetches(spark)).collect()}
    assert got == {"77": 1, "78": 0}


def test_subjects_pending_and_pairing(spark):
    f = fetches(spark)
    mapped = {r.subject: r.class_code for r in articles.subject_classes(f, spark).collect()}
    assert mapped == {"cancer": "MEDI", "biophysics": "PHYS", "ocean-sciences": "UNKNOWN"}
    pending = {(r.subject, r.year) for r in articles.pending_listings(f, articles.listing_requests(spark)).collect()}
    assert ("cancer", 2020) not in pending and ("biophysics", 2019) in pending and len(pending) == 119
    paired = {(r.listing_fetch_id, r.pos): r.article_fetch_id
              for r in articles.attach_details(pages.listing_cards(f), f).collect()}
    assert paired[(1, 0)] == 11 and paired[(2, 0)] == 11 and (1, 2) not in paired


def test_article_features_and_ids(spark):
    f = fetches(spark)
    feats, rejects = articles.article_features(pages.listing_cards(f), pages.article_details(f), spark)
    rows = {(r.listing_fetch_id, r.pos): r for r in feats.collect()}
    assert set(rows) == {(1, 0), (2, 0), (4, 0)}
    assert rows[(4, 0)].class_code == "UNKNOWN"
    r = rows[(1, 0)]
    assert (r.class_code, r.co_authorship, r.ref_count, r.citation_count, r.source) == ("MEDI", 2, 2, 1, 1.5)
    reasons = {(x.listing_fetch_id, x.pos): x.reason for x in rejects.collect()}
    assert reasons[(1, 1)] == "one_header" and reasons[(1, 3)] == "no_date" and reasons[(1, 2)] == "no_page"
    offset = spark.createDataFrame([(9999,)], "max_id long")
    ranked = ids.consecutive_ranks(feats, ["subject", "year", "listing_fetch_id", "pos"])
    got = sorted((x.listing_fetch_id, x.pos, x.id) for x in ids.prefixed_ids(ranked, offset).collect())
    assert got == [(1, 0, "N10000"), (2, 0, "N10001"), (4, 0, "N10002")]


def test_consecutive_ranks_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("id", "cast(id % 13 as int) k")
    ranked = ids.consecutive_ranks(df, ["k", "id"]).collect()
    expected = {row[1]: i + 1 for i, row in enumerate(sorted(((r.k, r.id) for r in ranked)))}
    assert all(r["rank"] == expected[r.id] for r in ranked)


def test_card_arrays_round_trip(spark, scratch):
    cards = pages.listing_cards(fetches(spark))
    written = {r.file_name: r.n_items for r in articles.write_card_arrays(cards, scratch).collect()}
    assert written == {"data_research_cancer_2020.json": 12, "data_research_ocean-sciences_2019.json": 1}
    back = articles.read_card_arrays(spark, scratch)
    rows = back.where("file = 'data_research_cancer_2020.json'").orderBy("pos").collect()
    assert len(rows) == 12 and rows[0].subject == "cancer" and rows[0].year == 2020
    # Listing fetch 1 (ten cards) comes before fetch 2 (two cards), each in card order.
    assert [r.title for r in rows[:2]] == ["Title & 0", "Title & 1"] and rows[10].title == "Title & 0"
    assert back.where("subject = 'ocean-sciences'").count() == 1


def test_missing_section_counts_option(spark):
    f = fetches(spark)
    no_sections = ARTICLE.replace('aria-labelledby="Bib1"', 'aria-labelledby="Other"').replace(
        'id="further-reading-section"', 'id="elsewhere"')
    rows = page_rows() + [(30, "https://j.example.org/articles/a4", 200, T0, None, None, no_sections)]
    f = spark.createDataFrame(rows, PAGES)
    cards = pages.listing_cards(f)
    plain = articles.checked_article_features(cards, pages.article_details(f), spark)
    legacy = articles.checked_article_features(cards, pages.article_details(f), spark, missing_counts=(28, 33))
    pick = "listing_fetch_id = 1 AND pos = 4"
    assert tuple(plain.where(pick).select("ref_count", "citation_count").first()) == (0, 0)
    assert tuple(legacy.where(pick).select("ref_count", "citation_count").first()) == (28, 33)
    assert tuple(legacy.where("listing_fetch_id = 1 AND pos = 0").select("ref_count", "citation_count").first()) == (2, 1)


def test_listing_profile(spark):
    f = fetches(spark)
    got = {(r.subject, r.year): tuple(r)[2:]
           for r in articles.listing_profile(f, pages.listing_cards(f), pages.article_details(f), spark).collect()}
    # cancer 2020: two fetches of one search, 10 + 2 cards; only cards 0 of each have a usable page.
    assert got[("cancer", 2020)][:3] == (2, 2, 12) and got[("cancer", 2020)][3] == 2
    assert got[("biophysics", 2019)] == (1, 0, 0, 0, 0, 0, 0)


def test_array_items_come_piece_by_piece():
    import io

    from citelens.sources.files import json_array_items

    text = ' [ {"a": "]}, {", "é": [1]} , {"b": {"c": 2}}\n,{}]'.encode()
    for chunk in (1, 2, 5, 1000):
        assert list(json_array_items(io.BytesIO(text), chunk)) == ['{"a": "]}, {", "é": [1]}', '{"b": {"c": 2}}', "{}"]
    assert list(json_array_items(io.BytesIO(b"[]"))) == []
    for broken in (b"", b'{"a": 1}', b'[{"a": 1}', b'[{"a": 1}, 5]'):
        with pytest.raises(ValueError):
            list(json_array_items(io.BytesIO(broken)))
