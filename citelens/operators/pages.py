"""Fetched journal pages: listing cards, article details and cited-by counts.

A page row is ``fetch_id, url, status, fetched_at, subject, year, html``;
listing pages carry the subject and year of their search.  Pages are
filtered in Spark first, then each remaining page is parsed once on the
executors by an Arrow-batched Python stage; everything after the parse
(projections, joins, ids) is built-in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from citelens.functions.html import Element, parse_html

# Rows of parsed pages are handed on after this many characters of HTML.
HTML_AT_ONCE = 4 << 20
# Cards read from each listing page, in document order.
CARDS_PER_PAGE = 10
# Class attributes of the listing elements, matched as whole values.
CARD_CLASS = "u-full-height c-card c-card--flush"
CARD_LINK_CLASS = "c-card__link u-link-inherit"
CARD_AUTHORS_CLASS = "c-author-list c-author-list--compact c-author-list--truncated"
CARD_JOURNAL_CLASS = "c-meta__item c-meta__item--block-at-lg u-text-bold"
CARD_VOLUME_CLASS = "c-meta__item c-meta__item--block-at-lg"

CARD_FIELDS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("article_type", T.StringType()),
    T.StructField("open_access", T.StringType()),
    T.StructField("publication_date", T.StringType()),
    T.StructField("journal", T.StringType()),
    T.StructField("volume_pages", T.StringType()),
])
CARD_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    *CARD_FIELDS.fields,
])

REFERENCE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("details", T.StringType()),
    T.StructField("article_link", T.StringType()),
    T.StructField("cas_link", T.StringType()),
    T.StructField("scholar_link", T.StringType()),
])
RECOMMENDATION = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
])
CITING_WORK = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("journal", T.StringType()),
])
DETAIL_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("n_headers", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("journal", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("article_number", T.StringType()),
    T.StructField("publication_year", T.StringType()),
    T.StructField("accesses", T.StringType()),
    T.StructField("altmetric", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("references", T.ArrayType(REFERENCE)),
    T.StructField("recommendations", T.ArrayType(RECOMMENDATION)),
    T.StructField("published_datetime", T.StringType()),
    T.StructField("cited_by", T.ArrayType(CITING_WORK)),
    T.StructField("has_references", T.BooleanType()),
    T.StructField("has_cited_by", T.BooleanType()),
])
CITED_BY_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("citation_count", T.LongType()),
])

# Characters cut from the front of the volume text ("Volume").
VOLUME_PREFIX_LENGTH = 6
# Link texts that name a reference's article, CAS and scholar links, tested in this order.
REFERENCE_LINK_TEXTS = (("Article", "article_link"), ("CAS", "cas_link"), ("Google Scholar", "scholar_link"))
PUBLISHED_MARK = "Published"
_DIGITS = re.compile(r"[0-9]+")


def _site(url: str) -> str:
    parts = urlsplit(url or "")
    return f"{parts.scheme}://{parts.netloc}"


def _text(e: Element | None, default: str | None = None) -> str | None:
    return default if e is None else e.text()


def _joined(e: Element | None) -> str | None:
    return None if e is None else e.joined_text()


def extract_cards(html: str, page_url: str, limit: int = CARDS_PER_PAGE) -> list[dict]:
    """The first ``limit`` article cards of a listing page."""
    root = parse_html(html)
    site = _site(page_url)
    cards = []
    for pos, card in enumerate(root.find_all("article", CARD_CLASS)[:limit]):
        anchor = card.find("a", CARD_LINK_CLASS)
        href = None if anchor is None else anchor.get("href")
        author_list = card.find("ul", CARD_AUTHORS_CLASS)
        authors = [""] if author_list is None else [s.text() for s in author_list.find_all("span", itemprop="name")]
        cards.append({
            "pos": pos,
            "title": _text(card.find("h3", "c-card__title")),
            "link": None if href is None else site + href,
            "summary": _text(card.find("div", "c-card__summary"), ""),
            "authors": authors,
            "article_type": _text(card.find("span", "c-meta__type")),
            "open_access": _text(card.find("span", "u-color-open-access"), ""),
            "publication_date": _text(card.find("time", itemprop="datePublished")),
            "journal": _text(card.find("div", CARD_JOURNAL_CLASS)),
            "volume_pages": _text(card.find("div", CARD_VOLUME_CLASS), ""),
        })
    return cards


def _first_token(e: Element | None) -> str | None:
    if e is None:
        return None
    tokens = e.joined_text(" ").split()
    return tokens[0] if tokens else None


def extract_detail(html: str) -> dict:
    """All detail fields of an article page; only ``n_headers`` below two headers."""
    root = parse_html(html)
    headers = root.find_all("header")
    out: dict = {"n_headers": len(headers)}
    if len(headers) < 2:
        return out
    head = headers[1]
    volume = _joined(head.find("b", data_test="journal-volume"))
    metrics = head.find_all("p", "c-article-metrics-bar__count")
    out.update({
        "title": _joined(head.find("h1", "c-article-title")),
        "category": _joined(head.find("li", data_test="article-category")),
        "authors": [a.joined_text() for a in head.find_all("a", data_test="author-name")],
        "journal": _joined(head.find("a", data_test="journal-link")),
        "volume": None if volume is None else volume[VOLUME_PREFIX_LENGTH:],
        "article_number": _joined(head.find("span", data_test="article-number")),
        "publication_year": _joined(head.find("span", data_test="article-publication-year")),
        "accesses": _first_token(metrics[0] if metrics else None),
        "altmetric": _first_token(metrics[1] if len(metrics) > 1 else None),
    })
    abstract = root.find("section", aria_labelledby="Abs1")
    content = None if abstract is None else abstract.find("div", "c-article-section__content")
    out["abstract"] = _joined(content)

    references = []
    bib = root.find("section", aria_labelledby="Bib1")
    out["has_references"] = bib is not None
    for pos, item in enumerate([] if bib is None else bib.find_all("li", "c-article-references__item")):
        ref = {"pos": pos, "details": _joined(item.find("p", "c-article-references__text")),
               "article_link": None, "cas_link": None, "scholar_link": None}
        for a in item.find_all("a"):
            label = "".join(a.strings())
            for mark, key in REFERENCE_LINK_TEXTS:
                if mark in label:
                    ref[key] = a.get("href")
                    break
        references.append(ref)
    out["references"] = references

    recs = root.find("section", aria_labelledby="inline-recommendations")
    out["recommendations"] = [
        {"pos": pos, "title": _text(card.find("h3", "c-article-recommendations-card__heading")),
         "link": (lambda a: None if a is None else a.get("href"))(card.find("a", "c-article-recommendations-card__link"))}
        for pos, card in enumerate([] if recs is None else recs.find_all("article", "c-article-recommendations-card"))
    ]

    dated = [li for li in root.find_all("li", "c-bibliographic-information__list-item")
             if PUBLISHED_MARK in "".join(li.strings()) and li.find("time") is not None]
    out["published_datetime"] = dated[-1].find("time").get("datetime") if dated else None

    citing = []
    further = root.find("div", id="further-reading-section")
    out["has_cited_by"] = further is not None
    for pos, item in enumerate([] if further is None else further.find_all("li", "c-article-further-reading__item")):
        heading = item.find("h3", "c-article-further-reading__title")
        anchor = None if heading is None else heading.find("a")
        author_list = item.find("ul", "c-author-list")
        citing.append({
            "pos": pos,
            "title": _text(heading),
            "link": None if anchor is None else anchor.get("href"),
            "authors": [] if author_list is None else [li.text() for li in author_list.find_all("li")],
            "journal": _text(item.find("p", "c-article-further-reading__journal-title")),
        })
    out["cited_by"] = citing
    return out


def extract_cited_by_count(html: str | None) -> int:
    """First run of digits in ``#pageTitleHeader``, 0 when there is none."""
    if not html:
        return 0
    header = parse_html(html).find(id="pageTitleHeader")
    match = None if header is None else _DIGITS.search("".join(header.strings()))
    return int(match.group()) if match else 0


def _arrow(schema: T.StructType) -> pa.Schema:
    return to_arrow_schema(schema)


def _page_stage(schema: T.StructType, rows_of: Callable[[dict], Iterable[dict]]):
    """A ``mapInArrow`` function giving the rows of every page.

    Pages are taken from their batch one at a time, and rows are handed on
    after every ``HTML_AT_ONCE`` characters of HTML, so a task's memory
    doesn't grow with its pages.
    """
    arrow_schema = _arrow(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, read = [], 0
            for i in range(batch.num_rows):
                (page,) = batch.slice(i, 1).to_pylist()
                rows.extend(rows_of(page))
                read += len(page["html"] or "")
                if read >= HTML_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                    rows, read = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return run


def _card_rows(limit: int):
    def rows(page: dict) -> list[dict]:
        return [{"fetch_id": page["fetch_id"], "subject": page["subject"], "year": page["year"], "page_url": page["url"], **card}
                for card in extract_cards(page["html"], page["url"], limit)]

    return rows


def _detail_rows(page: dict) -> list[dict]:
    return [{"fetch_id": page["fetch_id"], "url": page["url"], "fetched_at": page["fetched_at"], **extract_detail(page["html"])}]


def _cited_by_rows(page: dict) -> list[dict]:
    return [{"fetch_id": page["fetch_id"], "url": page["url"], "citation_count": extract_cited_by_count(page["html"])}]


def _usable() -> F.Column:
    return (F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")


def listing_pages(pages: DataFrame) -> DataFrame:
    """Successful listing fetches: a subject, status 200 and some HTML."""
    return pages.where(F.col("subject").isNotNull() & _usable())


def article_pages(pages: DataFrame) -> DataFrame:
    """Successful article fetches."""
    return pages.where(F.col("subject").isNull() & _usable() & F.col("url").contains("/articles/"))


def listing_cards(pages: DataFrame, limit: int = CARDS_PER_PAGE) -> DataFrame:
    """Cards of every successful listing page, ``pos`` 0 to ``limit - 1``."""
    listing = listing_pages(pages).select("fetch_id", "subject", "year", "url", "html")
    return listing.mapInArrow(_page_stage(CARD_SCHEMA, _card_rows(limit)), CARD_SCHEMA)


def article_details(pages: DataFrame) -> DataFrame:
    """The detail of every successful article page, parsed once.

    Pages with fewer than two headers keep only ``n_headers``; the
    projections below leave them out.
    """
    found = article_pages(pages).select("fetch_id", "url", "fetched_at", "html")
    return found.mapInArrow(_page_stage(DETAIL_SCHEMA, _detail_rows), DETAIL_SCHEMA)


def usable_details(details: DataFrame) -> DataFrame:
    return details.where(F.col("n_headers") >= 2)


def article_header(details: DataFrame) -> DataFrame:
    return usable_details(details).select(
        "fetch_id", "url", "title", "category", "authors", "journal", "volume", "article_number", "publication_year"
    )


def article_metrics(details: DataFrame) -> DataFrame:
    return usable_details(details).select("fetch_id", "accesses", "altmetric")


def article_abstract(details: DataFrame) -> DataFrame:
    return usable_details(details).select("fetch_id", "abstract")


def article_references(details: DataFrame) -> DataFrame:
    return usable_details(details).select("fetch_id", F.inline("references"))


def article_recommendations(details: DataFrame) -> DataFrame:
    return usable_details(details).select("fetch_id", F.inline("recommendations"))


def article_cited_by(details: DataFrame) -> DataFrame:
    return usable_details(details).select("fetch_id", F.inline("cited_by"))


def article_published_date(details: DataFrame) -> DataFrame:
    return usable_details(details).select(
        "fetch_id", F.try_to_date("published_datetime", "yyyy-MM-dd").alias("published_date")
    )


def cited_by_counts(pages: DataFrame) -> DataFrame:
    """Citation count of each stored cited-by result page, with its record id."""
    found = pages.where(F.col("url").contains("/citedby") & (F.col("status") == 200)).select("fetch_id", "url", "html")
    counts = found.mapInArrow(_page_stage(CITED_BY_SCHEMA, _cited_by_rows), CITED_BY_SCHEMA)
    return counts.select(
        "fetch_id",
        F.regexp_extract("url", r"[?&]eid=([^&#]*)", 1).alias("record_id"),
        "citation_count",
    )
