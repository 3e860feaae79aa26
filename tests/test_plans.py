"""Plan shape: each source parsed once, Python only where it is needed."""

import pytest

from citelens.operators import articles, citations, pages, records, scoring, trends
from citelens.streaming import decode

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInArrow", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return {name: spark.read.parquet(f"{folder}/{name}.parquet")
            for name in ("record_files", "citation_responses", "feature_messages", "paper_features",
                         "quarterly_totals", "page_fetches")}


@pytest.mark.parametrize("op", [
    records.author_count, records.record_authors, records.record_keywords, records.affiliation_tree,
    records.distinct_authors_by_class_year, records.normalized_documents,
])
def test_record_extractors_parse_once(tables, op):
    plan = plan_of(op(records.enveloped(tables["record_files"])))
    assert plan.count("parseJson") == 1
    # The only Python stage reads the UTF-16 members and those too large for the parser.
    assert plan.count("ArrowEvalPython") == plan.count("ArrowEvalPython [reduced_records") == 1 and "decode_utf16" in plan
    assert not any(s in plan for s in PYTHON_STAGES if s != "ArrowEvalPython")


def test_citation_join_parses_each_source_once(tables):
    recs = records.enveloped(tables["record_files"])
    assert plan_of(citations.attach_citations(recs, tables["citation_responses"])).count("parseJson") == 2


@pytest.mark.parametrize("op", [decode.decode_messages, decode.message_rejects, decode.raw_features])
def test_messages_parse_once(tables, op):
    assert plan_of(op(tables["feature_messages"])).count("parseJson") == 1


def test_scoring_and_trends_stay_in_the_jvm(tables):
    for df in (scoring.score_quarterly(tables["paper_features"]),
               scoring.dataset_counts(tables["paper_features"]),
               trends.cumulative_quarterly(tables["quarterly_totals"]),
               trends.forward_fill_scores(tables["quarterly_totals"])):
        plan = plan_of(df)
        assert not any(s in plan for s in PYTHON_STAGES)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_trend_windows_are_partitioned(tables):
    plan = plan_of(trends.cumulative_quarterly(tables["quarterly_totals"]))
    assert "Window" in plan and "SinglePartition" not in plan


def test_pages_parse_in_one_arrow_stage(tables):
    plan = plan_of(pages.article_header(pages.article_details(tables["page_fetches"])))
    assert plan.count("MapInArrow") == 1


def test_article_features_parse_each_page_once(spark, tables):
    fetches = tables["page_fetches"]
    features = articles.checked_article_features(pages.listing_cards(fetches), pages.article_details(fetches), spark)
    # One stage for the listing pages, one for the article pages.
    assert plan_of(features).count("MapInArrow") == 2


def test_article_features_start_python_workers_for_pages_only(spark, tables):
    fetches = tables["page_fetches"]
    plan = plan_of(articles.checked_article_features(pages.listing_cards(fetches), pages.article_details(fetches), spark))
    assert "ExistingRDD" not in plan
    assert not any(s in plan for s in PYTHON_STAGES if s != "MapInArrow")


def test_subject_classes_are_mapped_without_python(spark, tables):
    plan = plan_of(articles.subject_classes(tables["page_fetches"], spark))
    # Rows handed over by Python show up as an existing RDD; reading them starts workers of their own.
    assert "BroadcastHashJoin" in plan and "ExistingRDD" not in plan
    assert not any(s in plan for s in PYTHON_STAGES)
