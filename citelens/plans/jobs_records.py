"""Jobs over the archived record members and the citation lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelens import config
from citelens.operators import citations, impact, records, scoring
from citelens.operators.features import score_papers
from citelens.sources import archives
from citelens.sources.tables import read_table

RECORD_FILES = "record_files"
CITATION_RESPONSES = "citation_responses"


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORD_FILES)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return records.enveloped(_members(spark, folder))


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CITATION_RESPONSES)


def scan_record_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return archives.scan_record_files(_members(spark, folder))


def decode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    return archives.decode_documents(_members(spark, folder))


def parse_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every member; accepted records and rejects are stored apart.

    The parsed envelope is written once as a VARIANT column, partitioned by
    outcome: the ``ok`` and ``bad_seq`` folders are the record table later
    jobs read without decoding and parsing again.  The rejects (member key
    and reason) are a separate small table.
    """
    area = config.work_area(spark, "parse_records")
    parsed = records.parse_members(archives.once_each(_members(spark, folder)))
    parsed.write.partitionBy("outcome").parquet(f"{area}/members")
    stored = spark.read.parquet(f"{area}/members")
    (stored.where(F.col("outcome") != "ok").select("archive", "name", "id", "outcome")
        .write.parquet(f"{area}/rejects"))
    return stored.select("archive", "name", "id", "outcome")


def ingest_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-section documents of every record, with a rejects table.

    Documents and rejects come from one parse and one write, partitioned by
    status (``ok``, ``bad_seq`` documents; ``invalid_json``,
    ``no_envelope`` rejects).
    """
    area = config.work_area(spark, "ingest_records")
    members = archives.once_each(archives.usable_members(_members(spark, folder)))
    docs = records.normalized_documents(records.parse_members(members), keep=("outcome",), copies=False)
    docs = docs.withColumnRenamed("outcome", "status")
    docs.write.partitionBy("status").parquet(f"{area}/checked")
    stored = spark.read.parquet(f"{area}/checked")
    return stored.where(F.col("status").isin("ok", "bad_seq"))


def store_record_features(members: DataFrame, responses: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Features of accepted ``members`` and the rejects, from one parse and one write to ``path``."""
    checked = citations.checked_record_features(members, responses)
    checked.write.mode("overwrite").partitionBy("status").parquet(path)
    return citations.split_checked(members.sparkSession.read.schema(checked.schema).parquet(path))


def store_record_totals(features: DataFrame, path: str) -> DataFrame:
    """Quarterly class totals of stored features, normalised per archive year and written by year."""
    yearly = citations.scoring_input(features).withColumnRenamed("year", "archive_year")
    scored = score_papers(yearly, scope=["archive_year"])
    totals = scoring.quarterly_scores(scoring.calendar_parts(scoring.explode_classes(scored)), scope=["archive_year"])
    totals.repartition("archive_year").write.mode("overwrite").partitionBy("archive_year").parquet(path)
    return features.sparkSession.read.schema(totals.schema).parquet(path).select("archive_year", *scoring.TOTALS_COLUMNS)


def record_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table of accepted records; rejects stored with their reason.

    One parse and one write: the checked table is partitioned by status, so
    ``status=ok`` is the feature table and the other folders the rejects.
    """
    area = config.work_area(spark, "record_features")
    features, _ = store_record_features(_members(spark, folder), _responses(spark, folder), f"{area}/checked")
    return features


def records_to_quarterly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archives and lookups to quarterly class totals, normalised per archive year.

    Features are stored first so the parse runs once; the totals are
    written partitioned by archive year, one folder per yearly result.
    """
    area = config.work_area(spark, "records_to_quarterly")
    features, _ = store_record_features(_members(spark, folder), _responses(spark, folder), f"{area}/checked")
    return store_record_totals(features, f"{area}/totals")


def attach_citations_job(spark: SparkSession, folder: str) -> DataFrame:
    return citations.attach_citations(_records(spark, folder), _responses(spark, folder))


def pending_citation_lookups_job(spark: SparkSession, folder: str) -> DataFrame:
    return citations.pending_citation_lookups(_records(spark, folder), _responses(spark, folder))


def author_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.author_count(_records(spark, folder))


def subject_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.subject_classes(_records(spark, folder))


def record_classifications_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_classifications(_records(spark, folder))


def publication_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.publication_date(_records(spark, folder))


def reference_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.reference_count(_records(spark, folder))


def record_authors_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_authors(_records(spark, folder))


def record_references_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_references(_records(spark, folder))


def reference_authors_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.reference_authors(_records(spark, folder))


def record_correspondence_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_correspondence(_records(spark, folder))


def record_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_source(_records(spark, folder))


def record_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_history(_records(spark, folder))


def record_coredata_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_coredata(_records(spark, folder))


def record_creators_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_creators(_records(spark, folder))


def record_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_links(_records(spark, folder))


def record_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_keywords(_records(spark, folder))


def record_subject_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_subject_areas(_records(spark, folder))


def record_index_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_index_terms(_records(spark, folder))


def affiliation_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.affiliation_tree(_records(spark, folder))


def affiliation_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.affiliation_stats(_records(spark, folder))


def approx_distinct_authors_job(spark: SparkSession, folder: str) -> DataFrame:
    return records.distinct_authors_by_class_year(_records(spark, folder))


def ingest_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive year: members by outcome and citation lookup coverage."""
    return citations.ingest_profile(_members(spark, folder), _responses(spark, folder))


def country_collaboration_job(spark: SparkSession, folder: str) -> DataFrame:
    return impact.country_collaboration(_records(spark, folder), _responses(spark, folder))


def keyword_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return impact.keyword_impact(_records(spark, folder), _responses(spark, folder))


def institution_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return impact.institution_impact(_records(spark, folder), _responses(spark, folder))


def journal_impact_factor_job(spark: SparkSession, folder: str) -> DataFrame:
    return impact.journal_impact_factor(_records(spark, folder))
