"""Main text of web pages by a maximum-scoring subsequence.

A page is a row of words and tags.  Words score 1; a tag costs the more, the
more it is a sign of page furniture rather than content in labelled pages.  One
scan finds the contiguous stretch of highest total, which is the article: menus
and page furniture are short texts between costly tags.  Inside an ``article``
element tags are free, as all of it is content.  Elements that never belong to
an article (scripts, forms, adverts, comments and so on) are left out first.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.stored import drawn

# Comments, then tags with their attributes (a quoted value may hold ">"), then whatever else starts like a tag.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*+>?""", re.S)
# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
NEVER_CONTENT = RAW | {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object"}
# Whole names in class, id and role values of page furniture, adverts, notices and reader comments.  Longer names such as
# "has-sidebar" may belong to the frame around an article; there the costs of tags decide.
FURNITURE = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|"
    r"sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|\s)", re.I)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words that the border of a page or an article outweighs.
BORDERS = {"<html", "</html", "<body", "</body", "<article", "</article"}
BORDER_COST = 500.0
# Cost of a tag that no labelled page holds.
UNSEEN = 0.25
# Stands where an element was left out; it ends a block and costs nothing.
BREAK = "<>"
# Labelled pages to learn the costs from.
SAMPLE_PAGES = 1000


def raw_end(page: str, name: str, at: int) -> int:
    """Where the element ``name`` ends whose content, no markup, begins at ``at``."""
    end = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
    close = page.find(">", end.start()) if end else -1
    return close + 1 if close >= 0 else len(page)


def frames(page: str) -> set[int]:
    """Starts of the elements around the page's ``main`` element or, without one, its first ``article``."""
    at, around, unclosed = 0, None, {}
    for tag in MARKUP.finditer(page):
        name = (tag[2] or "").lower()
        if tag.start() < at or not name:
            continue
        if tag[1]:
            if unclosed.get(name):
                unclosed[name].pop()
        elif name in RAW:
            at = raw_end(page, name, tag.end())
        else:
            if name == "main" or name == "article" and around is None:
                around = {start for starts in unclosed.values() for start in starts}
            if name == "main":
                break
            if name not in VOID and not tag[3].endswith("/"):
                unclosed.setdefault(name, []).append(tag.start())
    return around or set()


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element never is content, by its name or what its attributes call it.

    Headings and inline elements are never called furniture: many sites name
    a heading after its words.
    """
    if name in NEVER_CONTENT or name == "header" and not in_article:
        return True
    if name in HEADINGS or name in INLINE or name in ("html", "body", "article", "main"):
        return False
    return any(FURNITURE.search(a or b or c) for a, b, c in NAMING.findall(attributes or ""))


def parts(page: str, furniture: bool = False) -> Iterator[tuple[str, str]]:
    """("text", text) and ("<name" or "</name", "") in page order, without what never is content.

    With ``furniture``, only elements that hold no markup are left out.
    """
    at, skipped, depth, inside = 0, "", 0, 0
    around = frames(page)
    for tag in MARKUP.finditer(page):
        if tag.start() < at:
            continue
        closing, name = tag[1], (tag[2] or "").lower()
        if skipped:
            if name == skipped and not (tag[3] or "").endswith("/"):
                depth += -1 if closing else 1
                if depth == 0:
                    skipped, at = "", tag.end()
            elif closing and name in ("body", "html") or not closing and name == "body":
                skipped, at = "", tag.end()  # an element left open ends with the part of the page it is in
            continue
        if tag.start() > at:
            yield "text", page[at:tag.start()]
        at = tag.end()
        if not name:
            continue
        if name in ("article", "main"):
            inside = max(0, inside + (-1 if closing else 1))
        if not closing and name not in VOID and tag.start() not in around and (
                name in RAW or not furniture and is_furniture(name, tag[3], inside > 0)):
            if name in RAW:
                at = raw_end(page, name, at)
            elif not tag[3].endswith("/"):
                skipped, depth = name, 1
            if name not in RAW:
                yield BREAK, ""
            continue
        yield ("</" if closing else "<") + name, ""
    if not skipped and at < len(page):
        yield "text", page[at:]


def kind_counts(pages: list[str]) -> Counter:
    """How often each (kind, inside an article?) occurs in pages that label their content by an ``article`` element.

    Kinds are tags and "text", which counts words.
    """
    counts = Counter()
    for page in pages:
        depth = 0
        for kind, text in parts(page, furniture=True):
            depth -= kind == "</article"
            counts[kind, depth > 0] += len(html.unescape(text).split()) if kind == "text" else 1
            depth += kind == "<article"
    return counts


def tag_costs(counts: Counter) -> dict[str, float]:
    """Cost in words of each tag outside articles, from :func:`kind_counts`.

    A word speaks for content, and a tag against it, by the logarithm of how
    much more often it is found on one side than on the other; the cost
    is the ratio of the two.
    """
    kinds = {kind for kind, _ in counts}
    content, rest = (sum(n for (_, side), n in counts.items() if side is inside) + len(kinds) for inside in (True, False))

    def evidence(kind: str) -> float:
        return math.log((counts[kind, True] + 1) / content) - math.log((counts[kind, False] + 1) / rest)

    word = max(evidence("text"), 0.1)
    costs = {kind: max(0.0, -evidence(kind) / word) for kind in kinds if kind != "text"}
    return costs | dict.fromkeys(BORDERS, BORDER_COST) | {BREAK: 0.0}


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The main text of ``page``: one line per block, white space collapsed; empty if there is none."""
    tokens = [(kind, html.unescape(text)) for kind, text in parts(page or "")]
    best, total, start, region, depth = 0.0, 0.0, 0, (0, 0), 0
    for k, (kind, text) in enumerate(tokens):
        if kind != "text":
            depth = max(0, depth + (kind == "<article") - (kind == "</article"))
            if not depth or kind in BORDERS:
                total -= costs.get(kind, UNSEEN)
        elif words := len(text.split()):
            if total <= 0:
                total, start = 0.0, k
            total += words
            if total > best or math.isclose(total, best) and start == region[0]:
                best, region = total, (start, k + 1)
    blocks = [[]]
    for kind, text in tokens[slice(*region)]:
        if kind == "text":
            blocks[-1].append(text)
        elif kind.lstrip("</") not in INLINE:
            blocks.append([])
        elif kind == "<br":
            blocks[-1].append(" ")
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def fit_tag_costs(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Costs learned from about ``sample_pages`` rows of ``pages`` (page_id, html): those with one article element.

    Pages are counted where they are read; the driver gets one number per kind of tag.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = kind_counts(batch["html"].to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in counts], pa.string()), pa.array([i for _, i in counts], pa.bool_()),
                                              pa.array(list(counts.values()), pa.int64())], names=["kind", "inside", "n"])

    sample = drawn(pages.select("page_id", "html"), "page_id", sample_pages).where(
        F.regexp_count("html", F.lit("(?i)<article[ >]")) == 1)
    found = sample.select("html").mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    return tag_costs(Counter({(r.kind, r.inside): r.n for r in found.collect()}))


def main_texts(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` of every row of ``pages`` (page_id, url, html); null html is empty."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), costs) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
