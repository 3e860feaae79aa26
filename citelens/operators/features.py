"""The paper feature table: typing, de-duplication and impact scores.

A feature row is ``id, publicDate, source, coAuthorship, citationCount,
refCount, Class``.  Delivered rows arrive as text; :func:`typed_features`
gives them types, and the scoring operators work on the typed form::

    id string, public_date date, source double, co_authorship int,
    citation_count int, ref_count int, classes array<string>

Scores are normalised by the largest value of each metric within a scope
(all papers by default, or e.g. one delivered file), so a new maximum
changes every score of its scope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelens import config
from citelens.functions.columns import class_list, day_month_year, digits_int

METRICS = ("citation_count", "ref_count", "co_authorship")
MAXIMA = ("max_citations", "max_references", "max_authors")


def typed_features(raw: DataFrame) -> DataFrame:
    """Type delivered text features; other columns are kept as they are."""
    typed = {
        "public_date": day_month_year("publicDate"),
        "source": F.col("source").try_cast("double"),
        "co_authorship": digits_int("coAuthorship"),
        "citation_count": digits_int("citationCount"),
        "ref_count": digits_int("refCount"),
        "classes": class_list("Class"),
    }
    text_cols = {"publicDate", "source", "coAuthorship", "citationCount", "refCount", "Class"}
    rest = [c for c in raw.columns if c not in text_cols and c != "id"]
    return raw.select("id", *[v.alias(k) for k, v in typed.items()], *rest)


def dedup_papers(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per paper.  Repeated ids are copies, so any row may stay.

    Planned as an aggregate with a map-side partial step, so a paper
    repeated very often is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def clean_features(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated features with the calendar year and quarter."""
    t = typed_features(dedup_papers(raw))
    return t.select(
        "id",
        "public_date",
        F.year("public_date").alias("year"),
        F.quarter("public_date").alias("quarter"),
        "source",
        "co_authorship",
        "citation_count",
        "ref_count",
        "classes",
        *[c for c in t.columns if c not in {"id", "public_date", "source", "classes", *METRICS}],
    )


def metric_maxima(features: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Largest citation, reference and co-author count per scope.

    Copies of a paper do not change a maximum, so this runs on the rows as
    delivered, before de-duplication, class split or null removal.
    """
    aggs = [F.max(m).alias(x) for m, x in zip(METRICS, MAXIMA)]
    if scope:
        return features.groupBy(*scope).agg(*aggs)
    return features.agg(*aggs)


def attach_maxima(features: DataFrame, maxima: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Put the maxima of each row's scope on the row.

    The global maxima are one row, read as a scalar subquery that runs once
    (no join at all).  Scoped maxima have one row per scope value and are
    joined on the scope, leaving the broadcast decision to the adaptive
    planner's measured sizes.
    """
    if scope:
        return features.join(maxima, list(scope), "left")
    one = maxima.select(F.struct(*MAXIMA)).scalar()
    return features.withColumn("_maxima", one).select(
        *features.columns, *[F.col("_maxima")[m].alias(m) for m in MAXIMA])


def impact_score(
    citation_weight: float = config.CITATION_WEIGHT,
    reference_weight: float = config.REFERENCE_WEIGHT,
    coauthor_weight: float = config.COAUTHOR_WEIGHT,
) -> Column:
    """Weighted, max-normalised score of a row that carries its maxima.

    ``round(source * (0.4*(c/maxC*10) + 0.2*(r/maxR*10) + 0.1*(a/maxA*10)), 4)``,
    NULL when a metric or the source is NULL or a maximum is 0.
    """
    scale = config.METRIC_SCALE

    def term(metric: str, maximum: str) -> Column:
        return F.try_divide(F.col(metric), F.col(maximum)) * scale

    inner = (
        F.lit(citation_weight) * term("citation_count", "max_citations")
        + F.lit(reference_weight) * term("ref_count", "max_references")
        + F.lit(coauthor_weight) * term("co_authorship", "max_authors")
    )
    return F.round(F.col("source") * inner, config.SCORE_DECIMALS)


def score_papers(typed: DataFrame, scope: Sequence[str] = (), maxima: DataFrame | None = None) -> DataFrame:
    """Add ``score`` to de-duplicated typed papers.

    ``maxima`` may be given when it was computed from another plan (for
    instance from the raw rows, which saves a pass over the de-duplicated
    table); otherwise it is computed from ``typed``.
    """
    if maxima is None:
        maxima = metric_maxima(typed, scope)
    scored = attach_maxima(typed, maxima, scope).withColumn("score", impact_score())
    return scored.drop(*MAXIMA)
