"""Who and what has impact: countries, keywords, institutions and journals.

All of these work on parsed records.  What a record lists is cleaned and
made distinct inside the record; only narrow rows are joined with the
citation counts and totalled, and totals are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens.functions import variant as V
from citelens.operators import citations
from citelens.operators import records as rec

# White space of any kind, no-break and thin spaces included.
ANY_SPACE = r"(?U)[\\s\\x1C-\\x1F]+"
YEAR = f"try_cast({rec.pubdate_text('year')} AS INT)"


def tidy(name: str) -> str:
    """A name in lower case with single spaces between words, so that case and spacing don't matter (SQL)."""
    return f"lower(trim(regexp_replace({name}, '{ANY_SPACE}', ' ')))"


def distinct_names(values: str, cleaned: str = "{}") -> str:
    """The distinct values of a list that aren't missing or blank, each as the SQL ``cleaned`` writes it."""
    x, y = V.fresh("x"), V.fresh("y")
    return (f"array_distinct(filter(transform({values}, {x} -> {cleaned.format(x)}), "
            f"{y} -> {y} IS NOT NULL AND trim(regexp_replace({y}, '{ANY_SPACE}', ' ')) != ''))")


def affiliation_texts(field: str) -> str:
    """``field`` of every affiliation of a record that is an object; NULL where it is missing."""
    a, b = V.fresh("f"), V.fresh("f")
    return (f"transform(filter({V.as_list(V.get(rec.R, 'affiliation'))}, {a} -> {V.is_object(a)}), "
            f"{b} -> {V.text(b, field, default=None)})")


def _totals(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("papers"),
                                   F.coalesce(F.sum("citation_count"), F.lit(0)).cast("bigint").alias("citations"))


def country_collaboration(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Joint papers and their citations per pair of countries and publication year.

    Pairs are made inside each record, in code-point order, so nothing is
    joined to find them.  A record counts once for a pair.
    """
    c, i, d = V.fresh("c"), V.fresh("i"), V.fresh("d")
    countries = rec.per_record(records, doi=rec.doi_expr(), year=YEAR,
                               countries=f"array_sort({distinct_names(affiliation_texts('affiliation-country'))})")
    pairs = F.expr(f"flatten(transform(countries, ({c}, {i}) -> transform(slice(countries, {i} + 2, size(countries)), "
                   f"{d} -> named_struct('country_a', {c}, 'country_b', {d}))))")
    counted = citations.with_citation_count(countries, responses)
    return _totals(counted.select("year", "citation_count", F.inline(pairs)), "country_a", "country_b", "year")


def keyword_impact(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Papers and their citations per author keyword and publication year."""
    keywords = rec.per_record(records, doi=rec.doi_expr(), year=YEAR,
                              keywords=distinct_names(rec.keywords_expr(), tidy("{}")))
    counted = citations.with_citation_count(keywords, responses)
    return _totals(counted.select(F.explode("keywords").alias("keyword"), "year", "citation_count"), "keyword", "year")


def relative_citations(papers: DataFrame) -> DataFrame:
    """``papers`` with ``relative``: citations over what its classes and year lead one to expect.

    Expected is the mean over all papers of the same class and year; a paper
    of several classes gets the mean of its ratios.  Where nothing is
    expected, the ratio is 1.
    """
    per_class = papers.select(*rec.MEMBER_KEY, "year", "citation_count", F.explode("classes").alias("class_code"))
    expected = per_class.groupBy("class_code", "year").agg(F.avg("citation_count").alias("expected"))
    ratio = F.when(F.col("expected") == 0, 1.0).otherwise(F.try_divide("citation_count", "expected"))
    ratios = per_class.join(expected, ["class_code", "year"]).groupBy(*rec.MEMBER_KEY).agg(F.avg(ratio).alias("relative"))
    return papers.join(ratios, rec.MEMBER_KEY)


def h_index(papers: DataFrame, key: str) -> DataFrame:
    """(``key``, h_index): the largest h for which h of the key's papers have h citations or more.

    Papers are first counted per citation number, so a window holds the
    different numbers of one key, not its papers.
    """
    counts = papers.groupBy(key, "citation_count").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy(key).orderBy(F.desc("citation_count")))
    return counts.select(key, F.least("citation_count", at_least).alias("h")).groupBy(key).agg(
        F.max("h").cast("int").alias("h_index"))


def institution_impact(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Papers, citations, relative impact and h-index of every institution.

    Only papers with a year, a class and a known citation count take part.
    """
    papers = citations.with_citation_count(rec.per_record(
        records, doi=rec.doi_expr(), year=YEAR, classes=distinct_names(rec.subject_classes_expr()),
        institutions=distinct_names(affiliation_texts("affilname"))), responses)
    usable = papers.where(F.col("year").isNotNull() & (F.size("classes") > 0) & F.col("citation_count").isNotNull())
    rows = relative_citations(usable).select(F.explode("institutions").alias("institution"), "citation_count", "relative")
    totals = rows.groupBy("institution").agg(
        F.count(F.lit(1)).alias("papers"), F.sum("citation_count").cast("bigint").alias("citations"),
        F.avg("relative").alias("relative_impact"))
    return totals.join(h_index(rows, "institution"), "institution")


# Papers of this many years before count for a journal's impact factor.
IMPACT_YEARS = 2


def journal_impact_factor(records: DataFrame, years: int = IMPACT_YEARS) -> DataFrame:
    """Citations in a year to a journal's papers of the ``years`` before, per such paper.

    References name journal and year in words; names are compared by
    :func:`tidy`.  Years in which no record appeared have no factor.
    """
    x = V.fresh("x")
    cited = (f"transform({rec.references_list()}, {x} -> named_struct("
             f"'journal', {tidy(V.text(x, 'ref-info', 'ref-sourcetitle', default=None))}, "
             f"'cited_year', try_cast({V.text(x, 'ref-info', 'ref-publicationyear', '@first', default=None)} AS INT)))")
    papers = rec.per_record(records, year=YEAR, journal=tidy(V.text(rec.R, "coredata", "prism:publicationName", default=None)),
                            cited=cited).where(F.col("year").isNotNull())

    def later(year: str) -> Column:
        return F.explode(F.sequence(F.col(year) + 1, F.col(year) + years))

    published = (papers.where("journal != ''").groupBy("journal", "year").agg(F.count(F.lit(1)).alias("n"))
                 .select("journal", later("year").alias("year"), "n").groupBy("journal", "year").agg(F.sum("n").alias("papers"))
                 .join(papers.select("year").distinct(), "year", "left_semi"))
    age = F.col("year") - F.col("cited_year")
    references = papers.select("year", F.inline("cited")).where(age.between(1, years) & (F.col("journal") != ""))
    counted = references.groupBy("journal", "year").agg(F.count(F.lit(1)).alias("citations"))
    n = F.coalesce("citations", F.lit(0))
    return published.join(counted, ["journal", "year"], "left").select(
        "journal", "year", "papers", n.alias("citations"), (n / F.col("papers")).alias("impact_factor"))
