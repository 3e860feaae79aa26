"""Jobs over the delivered paper features and quarterly totals.

Each job takes a session and the folder holding the input tables, runs
one plan and returns its result as a DataFrame.  Jobs that store results
write them under a fresh folder of the session's checkpoint root and
return what they wrote, read back, so the result is not computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens import config
from citelens.operators import features as feat
from citelens.operators import scoring, trends
from citelens.sources import csv as csv_io
from citelens.sources.tables import read_table

PAPER_FEATURES = "paper_features"
QUARTERLY_TOTALS = "quarterly_totals"


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAPER_FEATURES)


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, QUARTERLY_TOTALS)


def score_quarterly_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Quarterly class totals of delivered feature CSVs, written as one CSV.

    Reads every feature CSV under ``input_path`` with an all-text schema,
    scores each paper against the maxima over all papers, replaces the
    totals CSV at ``output_path`` and returns it read back.  An absent or
    empty input writes nothing and gives no rows.
    """
    raw = csv_io.read_feature_csv(spark, input_path)
    if raw.isEmpty():
        return spark.createDataFrame([], csv_io.TOTALS_SCHEMA)
    csv_io.write_totals_csv(scoring.score_quarterly(raw), output_path)
    return csv_io.read_totals_csv(spark, output_path)


def score_quarterly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly class totals of the stored paper feature table."""
    return scoring.score_quarterly(_features(spark, folder))


def score_quarterly_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly class totals of complete paper-class pairs only."""
    return scoring.score_quarterly_strict(_features(spark, folder))


def score_quarterly_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly class totals, each delivered file its own normalisation scope."""
    totals = scoring.score_quarterly(_features(spark, folder), scope=["source_file"])
    return totals.select("source_file", *scoring.TOTALS_COLUMNS)


def paper_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Impact score of every distinct paper."""
    return scoring.paper_scores(_features(spark, folder))


def metric_maxima_job(spark: SparkSession, folder: str) -> DataFrame:
    """Normalising maxima per delivered file."""
    return scoring.file_maxima(_features(spark, folder))


def clean_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated feature table."""
    return feat.clean_features(_features(spark, folder))


def top_papers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best papers of every class and year."""
    return scoring.top_papers(_features(spark, folder))


def class_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct papers per subject class."""
    return scoring.class_counts(_features(spark, folder))


def dataset_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the delivered features."""
    return scoring.dataset_counts(_features(spark, folder))


def max_assigned_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Highest delivered article id number."""
    return scoring.max_assigned_id(_features(spark, folder))


def export_feature_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned features as consumer CSV and return the written lines."""
    area = config.lasting_area(spark, "export_feature_csv", folder)
    wrote = csv_io.write_feature_csv(feat.clean_features(_features(spark, folder)), f"{area}/features")
    if not wrote:
        return spark.createDataFrame([], csv_io.FEATURE_CSV_SCHEMA)
    return csv_io.read_feature_csv(spark, f"{area}/features").drop("source_file")


def feature_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered features straight to gap-filled quarterly class trends.

    Scores and totals as the main job, then a dense 2018-2023 series per
    class with the last known score carried forward and running totals.
    """
    area = config.work_area(spark, "feature_trends")
    # The totals are stored first: the grid and the cells both read them, and
    # the scoring plan then runs once.
    scoring.score_quarterly(_features(spark, folder)).write.parquet(f"{area}/totals")
    totals = spark.read.parquet(f"{area}/totals")
    as_series = totals.select(F.lit("features").alias("series"), *scoring.TOTALS_COLUMNS)
    filled = trends.forward_fill_scores(as_series)
    return filled.select("class_code", "year", "quarter", "total_score", "paper_count", "cumulative_total_score")


# Trend jobs over quarterly_totals.

TREND_COLUMNS = ("series", "class_code", "year", "quarter", "total_score", "paper_count", "cumulative_total_score")


def cumulative_quarterly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running quarterly totals per series and class."""
    return trends.cumulative_quarterly(_totals(spark, folder)).select(*TREND_COLUMNS)


def forward_fill_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 2018-2023 series with the last known score carried forward."""
    out = trends.forward_fill_scores(_totals(spark, folder))
    return out.select(*TREND_COLUMNS)


def zero_fill_cumulative_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 2018-2023 series with empty quarters counted as 0."""
    out = trends.zero_fill_cumulative(_totals(spark, folder))
    return out.select(*TREND_COLUMNS)


def merge_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """All series merged into one class-by-quarter trend."""
    return trends.merge_trends(_totals(spark, folder)).select(
        "class_code", "year", "quarter", "total_score", "paper_count", "cumulative_total_score"
    )


def yearly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly score per origin and class."""
    return trends.yearly_scores(_totals(spark, folder)).select("origin", "class_code", "year", "total_score")


def cumulative_yearly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running yearly score per origin and class."""
    return trends.cumulative_yearly(_totals(spark, folder)).select(
        "origin", "class_code", "year", "total_score", "cumulative_score"
    )


def period_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and sort keys of every delivered period."""
    return trends.period_keys(_totals(spark, folder))


def sort_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows in reading order."""
    return trends.sort_trends(_totals(spark, folder))


def store_trend_report(totals: DataFrame, area: str) -> DataFrame:
    """Write the merged quarterly trend of ``totals`` and its yearly CSV under ``area``; gives the yearly table."""
    merged, _ = trends.trend_report(totals)
    merged.write.mode("overwrite").parquet(f"{area}/merged_quarterly")
    # The yearly table is derived from the stored quarterly trend, so the
    # merge runs once.
    stored = totals.sparkSession.read.parquet(f"{area}/merged_quarterly")
    yearly = stored.groupBy("class_code", "year").agg(
        F.round(F.sum("total_score"), config.SCORE_DECIMALS).alias("total_score")
    )
    csv_io.write_table_csv(
        yearly.select(F.col("class_code").alias("Class"), F.col("year").alias("Year"),
                      F.col("total_score").alias("Total Score")),
        f"{area}/yearly",
    )
    return yearly


def trend_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly impact per class: records gap-filled, articles merged in.

    Writes the merged quarterly trend (Parquet) and the yearly table
    (header CSV) and returns the yearly table.
    """
    area = config.work_area(spark, "trend_report")
    return store_trend_report(_totals(spark, folder), area)


def trend_csv_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series running totals written as header CSV and read back.

    One CSV per series with a ``Year.Quarter`` label; reading back uses a
    declared schema, so ``2020.1`` and ``2020.10`` stay distinct text.
    """
    area = config.lasting_area(spark, "trend_csv", folder)
    cumulative = trends.label_periods(trends.cumulative_quarterly(_totals(spark, folder)))
    csv_io.write_trend_csv(cumulative, f"{area}/trends")
    return csv_io.read_trend_csv(spark, f"{area}/trends")
