"""Listed articles: subject classes, pending work, page pairing and features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens import config
from citelens.operators import pages as pg
from citelens.sources.files import read_json_arrays, stream_json_arrays

# Subject slugs of the journal listings and the subject class code of each.
SUBJECT_CLASSES = {
    "biochemistry": "BIOC",
    "chemical-biology": "BIOC",
    "biophysics": "PHYS",
    "chemistry": "CHEM",
    "computational-biology-and-bioinformatics": "COMP",
    "immunology": "IMMU",
    "neuroscience": "NEUR",
    "biological-techniques": "MEDI",
    "biotechnology": "MEDI",
    "cancer": "MEDI",
    "cell-biology": "MEDI",
    "developmental-biology": "MEDI",
    "diseases": "MEDI",
    "drug-discovery": "MEDI",
    "genetics": "MEDI",
    "health-care": "MEDI",
    "medical-research": "MEDI",
    "microbiology": "MEDI",
    "molecular-biology": "MEDI",
    "pathogenesis": "MEDI",
    "physiology": "MEDI",
    "risk-factors": "MEDI",
    "structural-biology": "MEDI",
}
UNKNOWN_CLASS = "UNKNOWN"

# The twenty subjects whose listings are requested, and the requested years.
REQUESTED_SUBJECTS = (
    "biochemistry", "biophysics", "biotechnology", "cancer", "cell-biology", "chemical-biology", "chemistry",
    "computational-biology-and-bioinformatics", "diseases", "drug-discovery", "genetics", "health-care",
    "immunology", "medical-research", "microbiology", "molecular-biology", "neuroscience", "pathogenesis",
    "physiology", "risk-factors",
)
REQUESTED_YEARS = tuple(range(2018, 2024))


def subject_map(spark: SparkSession) -> DataFrame:
    """The subject classes as rows made of literals, so executors start no Python workers to read them."""
    pairs = [F.struct(F.lit(s).alias("subject"), F.lit(c).alias("class_code")) for s, c in sorted(SUBJECT_CLASSES.items())]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*pairs)))


def map_subject_class(df: DataFrame, spark: SparkSession, subject_col: str = "subject") -> DataFrame:
    """Add ``class_code`` for the subject slug; unmapped slugs get ``UNKNOWN``.

    The map is a fixed table of a few dozen rows, so it is broadcast.
    """
    mapping = F.broadcast(subject_map(spark).withColumnRenamed("subject", "_slug"))
    joined = df.join(mapping, F.col(subject_col) == F.col("_slug"), "left").drop("_slug")
    return joined.withColumn("class_code", F.coalesce("class_code", F.lit(UNKNOWN_CLASS)))


def subject_classes(pages: DataFrame, spark: SparkSession) -> DataFrame:
    subjects = pages.where(F.col("subject").isNotNull()).select("subject").distinct()
    return map_subject_class(subjects, spark)


def listing_requests(spark: SparkSession, subjects: Sequence[str] = REQUESTED_SUBJECTS,
                     years: Sequence[int] = REQUESTED_YEARS) -> DataFrame:
    """The work table of listing searches: every subject times every year."""
    return spark.createDataFrame([(s, y) for s in subjects for y in years], "subject string, year int")


def pending_work(wanted: DataFrame, done: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``wanted`` with no row of ``done`` on ``keys``: the work left for a rerun."""
    return wanted.join(done.select(*keys).distinct(), list(keys), "left_anti")


def pending_listings(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests without a successful fetch, so a rerun fetches only those."""
    return pending_work(requests, pg.listing_pages(pages), ["subject", "year"])


def listing_work(pages: DataFrame, requests: DataFrame, host: str = "https://journal.example.org",
                 date_range: bool = True) -> DataFrame:
    """Search address and output file of every listing request, and whether it is still to be fetched."""
    def escaped(c: Column) -> Column:
        return F.replace(F.url_encode(c), F.lit("+"), F.lit("%20"))

    url = F.concat(F.lit(f"{host}/search?article_type=research&subject="), escaped(F.col("subject")), F.lit("&order=relevance"))
    if date_range:
        year = F.col("year").cast("string")
        url = F.concat(url, F.lit("&date_range="), escaped(F.concat_ws("-", year, year)))
    open_work = pending_listings(pages, requests).withColumn("pending", F.lit(True))
    return requests.join(open_work, ["subject", "year"], "left").select(
        "subject", "year", url.alias("url"), F.format_string("research_%s_%d.json", "subject", "year").alias("file_name"),
        F.coalesce("pending", F.lit(False)).alias("pending"))


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """The latest successful non-empty fetch of each url (largest id on a tie).

    Page bodies are read only for their length.
    """
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0))
    latest = F.max(F.struct("fetched_at", "fetch_id"))
    return ok.groupBy("url").agg(latest.fetch_id.alias("article_fetch_id"))


def attach_details(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Cards paired with the fetch of their article; cards without one are dropped."""
    latest = latest_fetch_per_url(pages).withColumnRenamed("url", "link")
    return cards.select(F.col("fetch_id").alias("listing_fetch_id"), "pos", "link").join(latest, "link").select(
        "listing_fetch_id", "pos", "link", "article_fetch_id"
    )


def checked_article_features(cards: DataFrame, details: DataFrame, spark: SparkSession,
                             source_weight: float = config.ARTICLE_SOURCE_WEIGHT,
                             missing_counts: tuple[int, int] | None = None) -> DataFrame:
    """Feature columns of every listed card, with its ``status``.

    ``status`` is ``ok`` for a card whose latest page is usable, else the
    reject reason: ``no_page``, ``one_header`` or ``no_date``.  Every
    article page is parsed once (``details``); its small counts are reduced to
    the latest page of each address and joined to the cards, so page bodies
    are never shuffled.

    A missing references or further-reading section counts 0;
    ``missing_counts=(references, citations)`` gives those counts instead,
    e.g. ``(28, 33)``, the lengths of the placeholder texts older feature
    files were measured from.
    """
    # The latest fetch of each address (largest id on a tie) with its facts.
    latest = details.groupBy(F.col("url").alias("link")).agg(F.max(F.struct(
        "fetched_at",
        F.col("fetch_id").alias("article_fetch_id"),
        "n_headers",
        F.try_to_date("published_datetime", "yyyy-MM-dd").alias("public_date"),
        F.size("authors").alias("co_authorship"),
        F.size("cited_by").alias("citation_count"),
        F.size("references").alias("ref_count"),
        "has_references", "has_cited_by",
    )).alias("page"))
    facts = latest.select("link", "page.*")
    if missing_counts is not None:
        refs, cites = missing_counts
        facts = (facts.withColumn("ref_count", F.when(F.col("has_references"), F.col("ref_count")).otherwise(refs))
                 .withColumn("citation_count",
                             F.when(F.col("has_cited_by"), F.col("citation_count")).otherwise(cites)))
    listed = cards.select(F.col("fetch_id").alias("listing_fetch_id"), "pos", "link", "subject", "year")
    joined = listed.join(facts, "link", "left")
    status = (F.when(F.col("article_fetch_id").isNull() | F.col("n_headers").isNull(), "no_page")
              .when(F.col("n_headers") < 2, "one_header")
              .when(F.col("public_date").isNull(), "no_date")
              .otherwise("ok"))
    mapped = map_subject_class(joined.withColumn("status", status), spark)
    return mapped.select(
        "listing_fetch_id", "pos", "link", "class_code", "public_date", F.lit(source_weight).alias("source"),
        F.greatest(F.col("co_authorship"), F.lit(0)).cast("int").alias("co_authorship"),
        F.greatest(F.col("citation_count"), F.lit(0)).cast("int").alias("citation_count"),
        F.greatest(F.col("ref_count"), F.lit(0)).cast("int").alias("ref_count"),
        "subject", "year", "status",
    )


ARTICLE_FEATURE_COLUMNS = ("listing_fetch_id", "pos", "link", "class_code", "public_date", "source",
                           "co_authorship", "citation_count", "ref_count", "subject", "year")


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable article features and the rejected cards with their reason."""
    features = checked.where(F.col("status") == "ok").select(*ARTICLE_FEATURE_COLUMNS)
    rejects = checked.where(F.col("status") != "ok").select(
        "listing_fetch_id", "pos", "link", F.col("status").alias("reason"))
    return features, rejects


def article_features(cards: DataFrame, details: DataFrame, spark: SparkSession,
                     source_weight: float = config.ARTICLE_SOURCE_WEIGHT) -> tuple[DataFrame, DataFrame]:
    """Feature rows of listed articles with a usable page, and the rejects.

    Both come from :func:`checked_article_features`; store that table once
    when both are needed, so the pages are parsed a single time.
    """
    return split_checked(checked_article_features(cards, details, spark, source_weight))


def write_card_arrays(cards: DataFrame, folder: str, name_format: str = "data_research_%s_%d.json") -> DataFrame:
    """Write one JSON array file of cards per (subject, year), in listing order.

    Rows are partitioned by (subject, year) and sorted by listing fetch and
    card position; each task then streams its groups into their files, one
    card at a time, so a group is written by one task but never collected.
    Returns one row per written file (run an action to write).
    """
    fields = pg.CARD_FIELDS.fieldNames()
    rows = cards.select("subject", "year", "fetch_id", "pos", F.to_json(F.struct(*fields)).alias("card"))
    ordered = rows.repartition("subject", "year").sortWithinPartitions("subject", "year", "fetch_id", "pos")
    return ordered.mapInArrow(stream_json_arrays(folder, name_format), "file_name string, n_items long")


def read_card_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the card array files under ``folder``, with file name and position.

    The subject is the text between ``data_research_`` and the last ``_`` of
    the base name, and the year the digits after it.  Each file streams
    through one task.
    """
    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder).select("path")
    items = paths.mapInArrow(read_json_arrays, "file string, pos int, item string")
    rows = items.select("file", "pos", F.from_json("item", pg.CARD_FIELDS).alias("_card"))
    name = r"^data_research_(.*)_([0-9]+)\.json$"
    return rows.select(
        "file",
        "pos",
        F.regexp_extract("file", name, 1).alias("subject"),
        F.regexp_extract("file", name, 2).try_cast("int").alias("year"),
        "_card.*",
    )


def listing_profile(pages: DataFrame, cards: DataFrame, details: DataFrame, spark: SparkSession) -> DataFrame:
    """Per listing subject and year: fetches, cards, usable cards and rejects by reason.

    Shows where the page job loses articles (failed listing fetches,
    listed articles never fetched, pages with one header or no date).
    """
    listing = pages.where(F.col("subject").isNotNull())
    ok = (F.col("status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    fetches = listing.groupBy("subject", "year").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("ok_fetches"),
    )
    checked = checked_article_features(cards, details, spark)

    def n(status: str):
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("bigint").alias(status)

    per = checked.groupBy("subject", "year").agg(
        F.count(F.lit(1)).alias("cards"), n("ok"), n("no_page"), n("one_header"), n("no_date"))
    joined = fetches.join(per, ["subject", "year"], "left")
    counts = ["cards", "ok", "no_page", "one_header", "no_date"]
    return joined.select("subject", "year", "fetches", "ok_fetches",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
