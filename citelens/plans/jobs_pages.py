"""Jobs over the fetched journal pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens import config
from citelens.operators import articles, ids, pages, scoring
from citelens.operators.features import score_papers
from citelens.sources.tables import read_table

PAGE_FETCHES = "page_fetches"
PAPER_FEATURES = "paper_features"


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGE_FETCHES)


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return pages.listing_cards(_pages(spark, folder))


def _details(spark: SparkSession, folder: str) -> DataFrame:
    return pages.article_details(_pages(spark, folder))


def listing_cards_job(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select("fetch_id", "pos", "subject", "year", *pages.CARD_FIELDS.fieldNames())


def article_header_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.article_header(_details(spark, folder))


def article_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.article_metrics(_details(spark, folder))


def article_abstract_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.article_abstract(_details(spark, folder))


def article_references_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.article_references(_details(spark, folder))


def article_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.article_recommendations(_details(spark, folder))


def article_published_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.article_published_date(_details(spark, folder))


def article_cited_by_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.article_cited_by(_details(spark, folder))


def article_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """The full detail of every article page with two or more headers."""
    return pages.usable_details(_details(spark, folder))


def citation_count_from_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return pages.cited_by_counts(_pages(spark, folder))


def map_subject_class_job(spark: SparkSession, folder: str) -> DataFrame:
    return articles.subject_classes(_pages(spark, folder), spark)


def pending_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    return articles.pending_listings(_pages(spark, folder), articles.listing_requests(spark))


def listing_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return articles.listing_work(_pages(spark, folder), articles.listing_requests(spark))


def attach_details_job(spark: SparkSession, folder: str) -> DataFrame:
    return articles.attach_details(_cards(spark, folder), _pages(spark, folder))


def store_article_features(pages_table: DataFrame, path: str) -> DataFrame:
    """Features of the listed articles, read back from ``path``; rejected cards are stored beside them."""
    spark = pages_table.sparkSession
    checked = articles.checked_article_features(pages.listing_cards(pages_table), pages.article_details(pages_table), spark)
    checked.write.mode("overwrite").partitionBy("status").parquet(path)
    features, _ = articles.split_checked(spark.read.schema(checked.schema).parquet(path))
    return features


def article_totals(features: DataFrame) -> DataFrame:
    """Quarterly class totals of article features, scored against the maxima over all of them."""
    typed = features.withColumn("classes", F.array("class_code")).drop("class_code", "year", "subject")
    return scoring.quarterly_scores(scoring.calendar_parts(scoring.explode_classes(score_papers(typed))))


def _article_features(spark: SparkSession, folder: str, area: str) -> DataFrame:
    return store_article_features(_pages(spark, folder), f"{area}/checked")


def article_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of listed articles; cards without a usable page quarantined."""
    stored = _article_features(spark, folder, config.work_area(spark, "article_features"))
    return stored.drop("subject", "year")


def assign_article_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive ``N0001``-style ids continuing after the highest delivered one."""
    stored = _article_features(spark, folder, config.work_area(spark, "article_ids"))
    ranked = ids.consecutive_ranks(stored.select("listing_fetch_id", "pos", "subject", "year"),
                                   ["subject", "year", "listing_fetch_id", "pos"])
    offset = scoring.max_assigned_id(read_table(spark, folder, PAPER_FEATURES))
    return ids.prefixed_ids(ranked, offset).select("listing_fetch_id", "pos", "id")


def pages_to_quarterly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing and article pages to quarterly class totals over all years.

    Article features are stored with their assigned ids, then scored
    against the maxima over all articles and totalled per class and quarter.
    """
    area = config.work_area(spark, "pages_to_quarterly")
    stored = _article_features(spark, folder, area)
    ranked = ids.consecutive_ranks(stored, ["subject", "year", "listing_fetch_id", "pos"])
    offset = scoring.max_assigned_id(read_table(spark, folder, PAPER_FEATURES))
    ids.prefixed_ids(ranked, offset).write.mode("overwrite").parquet(f"{area}/features")
    article_totals(spark.read.parquet(f"{area}/features")).write.mode("overwrite").parquet(f"{area}/totals")
    return spark.read.parquet(f"{area}/totals")


def write_card_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cards stored as JSON under subject=/year= folders and read back."""
    area = config.lasting_area(spark, "card_partitions", folder)
    cards = _cards(spark, folder).select("subject", "year", "title", "link", "authors", "publication_date")
    cards.write.mode("overwrite").partitionBy("subject", "year").json(f"{area}/cards")
    schema = "title string, link string, authors array<string>, publication_date string, subject string, year int"
    return spark.read.schema(schema).json(f"{area}/cards").select(
        "subject", "year", "title", "link", "authors", "publication_date")


def listing_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing subject and year: fetches, cards, usable cards and rejects."""
    p = _pages(spark, folder)
    return articles.listing_profile(p, pages.listing_cards(p), pages.article_details(p), spark)
