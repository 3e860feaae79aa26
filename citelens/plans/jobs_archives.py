"""Jobs that start from a folder of yearly zip archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens.operators import citations
from citelens.plans.jobs_features import store_trend_report
from citelens.plans.jobs_pages import article_totals, store_article_features
from citelens.plans.jobs_records import store_record_features, store_record_totals
from citelens.sources.archives import archive_members, find_archives
from citelens.sources.tables import read_stored

LEDGER_SCHEMA = "archive string, delivery int"


def stored_archives(spark: SparkSession, area: str) -> DataFrame:
    """(archive, delivery) of every archive whose features are in the table of ``area``."""
    return read_stored(spark, f"{area}/ledger", LEDGER_SCHEMA)


def store_deliveries(spark: SparkSession, folder: str, responses: DataFrame, area: str) -> DataFrame:
    """Add the features of all archives in ``folder`` that ``area`` doesn't hold yet; gives the whole table.

    Archives are known by name and never read again; without a new one
    nothing is written.  Each run with new ones is a delivery, numbered from 1.
    Its archives are listed first, then its features and rejects (with their
    reason) are written, and the ledger names the archives last: a run
    that was cut off leaves no entry, and the next one writes the same
    delivery anew.
    """
    ledger = stored_archives(spark, area)
    new = find_archives(spark, folder).join(ledger, "archive", "left_anti")
    if not new.isEmpty():
        delivery = f"delivery={1 + (ledger.agg(F.max('delivery')).first()[0] or 0)}"
        # Written down, so that an archive arriving during the run waits for the next one.
        new.write.mode("overwrite").parquet(f"{area}/arrivals/{delivery}")
        arrived = spark.read.schema(new.schema).parquet(f"{area}/arrivals/{delivery}")
        checked = citations.checked_record_features(archive_members(arrived), responses)
        checked.write.mode("overwrite").partitionBy("status").parquet(f"{area}/members/{delivery}")
        arrived.select("archive").write.mode("overwrite").parquet(f"{area}/ledger/{delivery}")
    return delivered_features(spark, area)


DELIVERED_SCHEMA = ("archive string, name string, id string, year int, public_date date, source double, co_authorship int, "
                    "citation_count int, ref_count int, classes array<string>, status string, delivery int")


def delivered_features(spark: SparkSession, area: str) -> DataFrame:
    """Stored features of accepted members with their delivery; no rows before the first one."""
    deliveries = [r.delivery for r in stored_archives(spark, area).select("delivery").distinct().collect()]
    members = read_stored(spark, f"{area}/members", DELIVERED_SCHEMA)
    accepted = members.where((F.col("status") == "ok") & F.col("delivery").isin(deliveries))
    return accepted.select("archive", "name", "id", "delivery", "public_date", "source", "co_authorship", "citation_count",
                           "ref_count", "classes")


def full_impact_report(spark: SparkSession, folder: str, responses: DataFrame, pages: DataFrame, area: str) -> DataFrame:
    """Yearly impact per class from archives, citation lookups and journal pages, in one run.

    Records are scored within their archive year and their quarterly totals
    gap-filled; articles are scored together and merged in as they are.
    Under ``area`` stay the features and rejects of both sides, their
    quarterly totals, the merged quarterly trend with running totals and the
    yearly table as a header CSV.
    """
    features, _ = store_record_features(archive_members(find_archives(spark, folder)), responses, f"{area}/records")
    record_totals = store_record_totals(features, f"{area}/record_totals")
    article_totals(store_article_features(pages, f"{area}/articles")).write.mode("overwrite").parquet(f"{area}/article_totals")
    by_series = record_totals.withColumn("series", F.col("archive_year").cast("string")).drop("archive_year").withColumn(
        "origin", F.lit("records")).unionByName(
        spark.read.parquet(f"{area}/article_totals").withColumns({"series": F.lit("all"), "origin": F.lit("articles")}))
    return store_trend_report(by_series, area).select("class_code", "year", "total_score")
