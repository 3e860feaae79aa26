"""Quarterly class totals of scored papers and feature-table profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelens import config
from citelens.functions.columns import digits_int
from citelens.operators.features import (
    dedup_papers,
    metric_maxima,
    score_papers,
    typed_features,
)

TOTALS_COLUMNS = ("class_code", "year", "quarter", "total_score", "paper_count")


def explode_classes(scored: DataFrame) -> DataFrame:
    """One row per paper and class; every class gets the paper's full score."""
    return scored.withColumn("class_code", F.explode("classes"))


def calendar_parts(df: DataFrame, date_col: str = "public_date") -> DataFrame:
    """Add ``year`` and ``quarter`` of the publication date (NULL without one)."""
    return df.withColumn("year", F.year(date_col)).withColumn("quarter", F.quarter(date_col))


def quarterly_scores(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Totals per (scope, class, year, quarter) of paper-class pairs.

    ``total_score`` is the rounded sum (NULL when every score is NULL) and
    ``paper_count`` counts the pairs, NULL scores included.  The aggregate
    is combined map-side, so a dominant class does not overload one task.
    """
    keys = [*scope, "class_code", "year", "quarter"]
    return pairs.groupBy(*keys).agg(
        F.round(F.sum("score"), config.SCORE_DECIMALS).alias("total_score"),
        F.count(F.lit(1)).alias("paper_count"),
    )


def score_features(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Typed, de-duplicated and scored papers from delivered text features."""
    maxima_source = raw.select(
        *scope,
        digits_int("citationCount").alias("citation_count"),
        digits_int("refCount").alias("ref_count"),
        digits_int("coAuthorship").alias("co_authorship"),
    )
    typed = typed_features(dedup_papers(raw))
    return score_papers(typed, scope, metric_maxima(maxima_source, scope))


def score_quarterly(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Main scoring job body: papers with missing metrics still count."""
    pairs = calendar_parts(explode_classes(score_features(raw, scope)))
    return quarterly_scores(pairs, scope)


def score_quarterly_strict(raw: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """As :func:`score_quarterly`, dropping incomplete paper-class pairs first.

    The maxima still include the incomplete papers.
    """
    pairs = calendar_parts(explode_classes(score_features(raw, scope)))
    complete = pairs.dropna(
        subset=["public_date", "source", "co_authorship", "citation_count", "ref_count", "score", "class_code"]
    )
    return quarterly_scores(complete, scope)


def paper_scores(raw: DataFrame) -> DataFrame:
    """Score of every distinct paper against the maxima over all papers."""
    return score_features(raw).select("id", "score")


def top_papers(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best dated papers of every class and year; equal scores go to the smaller id.

    Each task keeps its own ``n`` best of a class and year before the
    shuffle, so a class with very many papers is never sorted in one place.
    """
    scored = calendar_parts(score_features(raw)).where(F.col("year").isNotNull() & F.col("score").isNotNull())
    pairs = scored.select(F.explode(F.array_distinct("classes")).alias("class_code"), "year", "id", "score", "citation_count")
    best = Window.partitionBy("class_code", "year").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "class_code", "year", "rank", "id", "score", "citation_count")


def file_maxima(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Maxima of the three metrics per delivered file."""
    typed = raw.select(
        file_col,
        digits_int("citationCount").alias("citation_count"),
        digits_int("refCount").alias("ref_count"),
        digits_int("coAuthorship").alias("co_authorship"),
    )
    return metric_maxima(typed, [file_col])


def class_counts(raw: DataFrame) -> DataFrame:
    """Distinct papers per class code."""
    typed = typed_features(dedup_papers(raw))
    return (
        typed.select(F.explode(F.array_distinct("classes")).alias("class_code"))
        .groupBy("class_code")
        .agg(F.count(F.lit(1)).alias("paper_count"))
    )


def dataset_counts(raw: DataFrame) -> DataFrame:
    """One-row profile: rows, distinct papers, distinct classes, complete pairs."""
    # Copies are counted while they are removed, so the rows are read once.
    fields = ("publicDate", "source", "coAuthorship", "citationCount", "refCount", "Class")
    papers = raw.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.any_value(F.struct(*fields)).alias("_row"))
    typed = typed_features(papers.select("id", "copies", "_row.*"))
    complete = F.lit(True)
    for c in ("public_date", "source", "co_authorship", "citation_count", "ref_count"):
        complete = complete & F.col(c).isNotNull()
    codes = typed.select("id", "copies", complete.alias("complete"), F.posexplode_outer(F.array_distinct("classes")).alias("k", "code"))
    # A paper's own numbers count on the row of its first class.
    first = F.coalesce("k", F.lit(0)) == 0

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return codes.agg(
        total(F.when(first, F.col("copies"))).alias("rows_received"),
        total(F.when(first & F.col("id").isNotNull(), 1)).alias("papers"),
        F.count_distinct("code").alias("classes"),
        total(F.when(F.col("complete") & F.col("code").isNotNull(), 1)).alias("complete_pairs"),
    )


def max_assigned_id(raw: DataFrame, id_col: str = "id") -> DataFrame:
    """Highest number among ``N<digits>`` article ids, 0 when there is none."""
    digits = F.regexp_extract(F.col(id_col), r"^N([0-9]+)$", 1)
    return raw.agg(
        F.coalesce(F.max(F.when(digits != "", digits.try_cast("long"))), F.lit(0).cast("long")).alias("max_id")
    )

