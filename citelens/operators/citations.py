"""Citation counts from stored lookup responses, and record features.

A lookup response row is ``doi, status, fetched_at, body`` with the count
at ``search-results.entry[0].citedby-count`` of the JSON body.  Responses
are reduced to one usable answer per DOI before they meet the records, so
the join sees at most one row per key on that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens import config
from citelens.functions import variant as V
from citelens.functions.columns import digits_int, empty_as_blank_class
from citelens.operators import records as rec

COUNT_PATH = V.path("search-results", "entry", 0, "citedby-count")
COUNT_PATH_IN_TEXT = "$.search-results.entry[0].citedby-count"


def response_counts(responses: DataFrame) -> DataFrame:
    """``doi, fetched_at, citation_count`` of status-200 responses (count NULL when unusable)."""
    # A body above the parser's limit is searched for the count alone.
    count_text = F.expr(f"CASE WHEN octet_length(body) > {V.PARSED_TEXT_BYTES} THEN get_json_object(body, '{COUNT_PATH_IN_TEXT}') "
                        f"ELSE try_variant_get(try_parse_json(body), '{COUNT_PATH}', 'string') END")
    # The text is its own column: used twice below, it stays one evaluation.
    texts = responses.where(F.col("status") == 200).select("doi", "fetched_at", count_text.alias("_count"))
    return texts.select("doi", "fetched_at", digits_int("_count", trim=False).alias("citation_count"))


def latest_citation_counts(responses: DataFrame) -> DataFrame:
    """One count per DOI: the latest usable answer, the larger count on a tie.

    Unusable answers are skipped inside the aggregate (``max`` ignores
    NULLs) rather than filtered before it, so each body is parsed once.
    """
    counts = response_counts(responses)
    usable = F.when(F.col("citation_count").isNotNull(), F.struct("fetched_at", "citation_count"))
    best = counts.groupBy("doi").agg(F.max(usable).alias("_best"))
    return best.where(F.col("_best").isNotNull()).select("doi", F.col("_best.citation_count").alias("citation_count"))


def with_citation_count(records: DataFrame, responses: DataFrame) -> DataFrame:
    """``records`` (archive, name, doi, ...) with the citation count of their DOI.

    A record without a DOI joins under its own name, which matches nothing,
    so that all of those don't meet in one task.
    """
    counts = latest_citation_counts(responses).withColumnRenamed("doi", "_answered")
    keyed = records.withColumn("_key", F.coalesce("doi", F.concat_ws("/", *rec.MEMBER_KEY)))
    found = F.col("doi").isNotNull() & (F.col("_key") == F.col("_answered"))
    return keyed.join(counts, found, "left").drop("_key", "_answered")


def attach_citations(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Every record with its DOI and citation count (NULL without an answer)."""
    dois = rec.per_record(records, doi=rec.doi_expr())
    return with_citation_count(dois, responses).select("id", "doi", "citation_count")


def pending_citation_lookups(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct record DOIs that have no usable answer yet."""
    dois = rec.per_record(records, doi=rec.doi_expr()).where(F.col("doi").isNotNull()).select("doi").distinct()
    answered = latest_citation_counts(responses).select("doi")
    return dois.join(answered, "doi", "left_anti")


def checked_record_features(members: DataFrame, responses: DataFrame,
                            source_weight: float = config.RECORD_SOURCE_WEIGHT) -> DataFrame:
    """Feature columns of every non-junk, non-empty member, with its ``status``.

    ``status`` is ``ok`` for accepted records (JSON objects under the
    envelope with valid author sequence numbers), else the reject reason
    (``invalid_json``, ``no_envelope`` or ``bad_seq``).  Storing this one
    table partitioned by status gives the feature table and the rejects
    from a single parse.
    """
    per = rec.per_record(
        rec.enveloped(members),
        keep=("year", "outcome"),
        only_enveloped=False,
        public_date=rec.publication_date_expr(),
        co_authorship=rec.author_count_expr(),
        ref_count=rec.reference_count_expr(),
        classes=rec.subject_classes_expr(),
        doi=rec.doi_expr(),
    )
    return with_citation_count(per, responses).select(
        "archive", "name", "id", "year", "public_date", F.lit(source_weight).alias("source"),
        F.col("co_authorship").cast("int"), F.col("citation_count").cast("int"),
        F.col("ref_count").cast("int"), "classes", F.col("outcome").alias("status"),
    )


FEATURE_COLUMNS = ("id", "year", "public_date", "source", "co_authorship", "citation_count", "ref_count", "classes")


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted features and the rejects (member key and reason) of a checked table."""
    features = checked.where(F.col("status") == "ok").select(*FEATURE_COLUMNS)
    rejects = checked.where(F.col("status") != "ok").select("archive", "name", "id", F.col("status").alias("reason"))
    return features, rejects


def record_features(members: DataFrame, responses: DataFrame,
                    source_weight: float = config.RECORD_SOURCE_WEIGHT) -> tuple[DataFrame, DataFrame]:
    """The seven-column feature table of accepted records, and the rejects.

    Both come from :func:`checked_record_features`; store that table once
    when both are needed, so the records are parsed a single time.
    """
    return split_checked(checked_record_features(members, responses, source_weight))


def scoring_input(features: DataFrame) -> DataFrame:
    """Record features in the typed scoring form; no SUBJABBR code gives ``['']``."""
    return features.withColumn("classes", empty_as_blank_class("classes"))


def ingest_profile(members: DataFrame, responses: DataFrame) -> DataFrame:
    """Per archive year: members by outcome, and records with a DOI and with a citation count.

    One row per archive year, for watching junk, broken files and lookup
    coverage across runs.  Copies of a member count once.
    """
    outcomes = rec.parse_members(members)
    per = rec.per_record(outcomes, keep=("year", "outcome"), only_enveloped=False, doi=rec.doi_expr())
    joined = with_citation_count(per, responses)
    is_record = F.col("outcome").isin(*rec.ENVELOPED)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("members"),
        *[n(F.col("outcome") == o).alias(o) for o in ("junk", "empty", "invalid_json", "no_envelope", "bad_seq", "ok")],
        n(is_record & F.col("doi").isNotNull()).alias("with_doi"),
        n(is_record & F.col("citation_count").isNotNull()).alias("with_citation_count"),
    )
