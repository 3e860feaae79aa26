"""Trend series over quarterly class totals.

Input rows are ``series, origin, class_code, year, quarter, total_score,
paper_count``: one delivered totals file per ``series``.  All windows run
per (series, class), whose size is bounded by the number of quarters, and
:func:`prepare_totals` hash-partitions the de-duplicated rows on exactly
those keys once, so the cell sums, the grid join and every window reuse
that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelens import config
from citelens.functions.columns import period_index, period_label

SERIES_KEYS = ("series", "class_code")
CELL_KEYS = ("series", "class_code", "year", "quarter")
DECIMALS = config.SCORE_DECIMALS


def _round(c):
    return F.round(c, DECIMALS)


def prepare_totals(totals: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Drop rows without a period or class, and identical repeated rows.

    Repeats are removed first by an aggregate with a map-side partial step,
    so a heavily repeated row never reaches one task in bulk; the distinct
    rows are then hash-partitioned on ``keys`` once, and the later cell sums
    and windows over supersets of them need no further exchange.
    """
    return distinct_totals(totals).repartition(*keys)


def distinct_totals(totals: DataFrame) -> DataFrame:
    """``totals`` without rows that lack a period or class, and without repeats."""
    return totals.where(F.col("year").isNotNull() & F.col("quarter").isNotNull() & F.col("class_code").isNotNull()).distinct()


def cell_totals(totals: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Sum rows sharing a cell: score NULL only when all are NULL."""
    return totals.groupBy(*keys).agg(
        _round(F.sum("total_score")).alias("total_score"),
        F.sum("paper_count").alias("paper_count"),
    )


def _running(partition: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(df: DataFrame, value: str, out: str, partition: Sequence[str], order: Sequence[str],
                  null_on_null: bool = True) -> DataFrame:
    """Running sum of ``value``; NULL on a row whose own value is NULL.

    Later rows keep summing the non-NULL values, as a cumulative sum that
    skips NULLs does.
    """
    total = _round(F.sum(value).over(_running(partition, order)))
    if null_on_null:
        total = F.when(F.col(value).isNotNull(), total)
    return df.withColumn(out, total)


def cumulative_quarterly(totals: DataFrame) -> DataFrame:
    """Per series and class, running total over the quarters present."""
    cells = cell_totals(prepare_totals(totals))
    return running_total(cells, "total_score", "cumulative_total_score", SERIES_KEYS, ("year", "quarter"))


Quarters = tuple[tuple[int, int], tuple[int, int]]
DEFAULT_QUARTERS: Quarters = (config.TREND_START, config.TREND_END)


def _index_range(quarters: Quarters) -> tuple[int, int]:
    (y0, q0), (y1, q1) = quarters
    return y0 * 4 + q0 - 1, y1 * 4 + q1 - 1


def quarter_grid(spark: SparkSession, start: tuple[int, int] = config.TREND_START,
                 end: tuple[int, int] = config.TREND_END) -> DataFrame:
    """Every quarter from ``start`` to ``end`` inclusive (an empty grid if reversed)."""
    lo, hi = _index_range((start, end))
    idx = spark.range(lo, max(lo, hi + 1), numPartitions=1)
    return idx.select(
        (F.col("id") / 4).cast("int").alias("year"),
        (F.col("id") % 4 + 1).cast("int").alias("quarter"),
    )


def densify(cells: DataFrame, quarters: Quarters = DEFAULT_QUARTERS,
            keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every (keys) group times every quarter of the range, with the group's cells.

    Each group generates its own quarters (no join with a grid table); cells
    outside the range are lost.  A reversed range gives no rows.
    """
    lo, hi = _index_range(quarters)
    groups = cells.select(*keys).distinct()
    steps = F.sequence(F.lit(lo), F.lit(hi)) if hi >= lo else F.array().cast("array<int>")
    frame = groups.select(*keys, F.explode(steps).alias("_q")).select(
        *keys, (F.col("_q") / 4).cast("int").alias("year"), (F.col("_q") % 4 + 1).cast("int").alias("quarter"))
    return frame.join(cells, [*keys, "year", "quarter"], "left")


def forward_fill(df: DataFrame, value: str, partition: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Carry the latest earlier non-NULL ``value`` into NULL rows."""
    w = _running(partition, order)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def forward_fill_scores(totals: DataFrame, quarters: Quarters = DEFAULT_QUARTERS) -> DataFrame:
    """Dense series per (series, class), last known score carried forward."""
    dense = densify(cell_totals(prepare_totals(totals)), quarters)
    filled = forward_fill(dense, "total_score", SERIES_KEYS, ("year", "quarter"))
    return running_total(filled, "total_score", "cumulative_total_score", SERIES_KEYS, ("year", "quarter"))


def zero_fill_cumulative(totals: DataFrame, quarters: Quarters = DEFAULT_QUARTERS) -> DataFrame:
    """Dense series per (series, class) with empty quarters counted as 0."""
    dense = densify(cell_totals(prepare_totals(totals)), quarters)
    zeroed = dense.withColumn("total_score", F.coalesce("total_score", F.lit(0.0)))
    return running_total(zeroed, "total_score", "cumulative_total_score", SERIES_KEYS, ("year", "quarter"),
                         null_on_null=False)


def union_series(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append two series by column name, keeping duplicates; missing columns are NULL."""
    return first.unionByName(second, allowMissingColumns=True)


def merge_series(series: DataFrame, keys: Sequence[str] = ("class_code", "year", "quarter"),
                 recompute_cumulative: bool = False) -> DataFrame:
    """Stack series and sum score, count and running total per cell.

    NULLs count as 0, so no merged value is NULL.  By default the series'
    running totals are summed, which can fall where one series has no row;
    ``recompute_cumulative`` instead takes the running total of the merged
    scores per class.
    """
    merged = series.groupBy(*keys).agg(
        _round(F.coalesce(F.sum("total_score"), F.lit(0.0))).alias("total_score"),
        F.coalesce(F.sum("paper_count"), F.lit(0)).cast("bigint").alias("paper_count"),
        _round(F.coalesce(F.sum("cumulative_total_score"), F.lit(0.0))).alias("cumulative_total_score"),
    )
    if recompute_cumulative:
        partition = [k for k in keys if k not in ("year", "quarter")]
        merged = running_total(merged.drop("cumulative_total_score"), "total_score", "cumulative_total_score",
                               partition, ("year", "quarter"), null_on_null=False)
    return merged


def merge_trends(totals: DataFrame, recompute_cumulative: bool = False) -> DataFrame:
    """Merge every delivered series into one class-by-quarter trend."""
    return merge_series(cumulative_quarterly(totals), recompute_cumulative=recompute_cumulative)


def yearly_scores(totals: DataFrame, keys: Sequence[str] = ("origin", "class_code")) -> DataFrame:
    """Total score per (keys, year), NULLs ignored and an all-NULL sum 0.

    Summed where the repeats were removed, so only partial sums meet under the few keys.
    """
    return distinct_totals(totals).groupBy(*keys, "year").agg(
        _round(F.coalesce(F.sum("total_score"), F.lit(0.0))).alias("total_score")
    )


def cumulative_yearly(totals: DataFrame, keys: Sequence[str] = ("origin", "class_code")) -> DataFrame:
    """Yearly totals with their running total across the years present."""
    yearly = yearly_scores(totals, keys)
    return running_total(yearly, "total_score", "cumulative_score", keys, ("year",), null_on_null=False)


def period_keys(totals: DataFrame) -> DataFrame:
    """Each distinct period as ``year.quarter`` text, sort number and year."""
    periods = totals.where(F.col("year").isNotNull() & F.col("quarter").isNotNull()).select("year", "quarter").distinct()
    label = period_label("year", "quarter")
    return periods.select(
        "year",
        "quarter",
        label.alias("period_label"),
        (F.col("year") * 10 + F.col("quarter")).cast("int").alias("period_sort"),
        F.split_part(label, F.lit("."), F.lit(1)).try_cast("int").alias("label_year"),
    )


def sort_trends(totals: DataFrame) -> DataFrame:
    """Rows in reading order: series, class (binary order), year, quarter."""
    rows = prepare_totals(totals).select("series", "class_code", "year", "quarter", "total_score", "paper_count")
    return rows.orderBy("series", "class_code", "year", "quarter")


def origin_cells(totals: DataFrame, origin: str) -> DataFrame:
    """Cells of one origin summed over its series, per (class, year, quarter)."""
    present = prepare_totals(totals, ("origin", "class_code")).where(F.col("origin") == origin)
    return cell_totals(present, ("class_code", "year", "quarter"))


def trend_report(totals: DataFrame, quarters: Quarters = DEFAULT_QUARTERS, filled_origin: str = "records",
                 other_origin: str = "articles") -> tuple[DataFrame, DataFrame]:
    """Gap-fill one origin on the grid, merge in the other, total by year.

    Returns the merged quarterly trend (with the summed running totals of
    the two sides) and the yearly totals per class.
    """
    order = ("year", "quarter")
    filled = forward_fill(densify(origin_cells(totals, filled_origin), quarters, ("class_code",)),
                          "total_score", ("class_code",), order)
    filled = running_total(filled, "total_score", "cumulative_total_score", ("class_code",), order)
    other = running_total(origin_cells(totals, other_origin), "total_score", "cumulative_total_score",
                          ("class_code",), order)
    merged = merge_series(filled.unionByName(other))
    yearly = merged.groupBy("class_code", "year").agg(_round(F.sum("total_score")).alias("total_score"))
    return merged, yearly


def label_periods(df: DataFrame) -> DataFrame:
    """Replace ``year`` and ``quarter`` with the ``Year.Quarter`` label."""
    return df.withColumn("period_label", period_label("year", "quarter")).drop("year", "quarter")


def sortable_period(df: DataFrame) -> DataFrame:
    """Add the consecutive quarter number used to order periods."""
    return df.withColumn("period_index", period_index("year", "quarter"))


def preview(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n sort, not a full collect)."""
    return df.orderBy(*order).limit(n)
