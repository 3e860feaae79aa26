import pytest
from pyspark.sql import functions as F

from citelens.functions.columns import class_list, day_month_year, digits_int
from citelens.operators import features as feat
from citelens.operators import scoring, scoring_sql
from tests.helpers import assert_same_rows, duckdb_rows

COLS = "id string, publicDate string, source string, coAuthorship string, citationCount string, " \
       "refCount string, Class string, source_file string"


def features(spark, rows):
    """Delivered feature rows made up for the tests."""
    return spark.createDataFrame(rows, COLS)


def test_text_parsing(spark):
    df = spark.createDataFrame(
        [(" 12 ", "31/05/2018", "['ENER', 'PHYS']"), ("N/A", "1/2/2020", "[]"), ("", "31/02/2020", "MEDI"),
         ("1.0", "2020-01-02", "['A',  'b']"), (None, None, "['X','Y']")],
        "n string, d string, c string")
    got = df.select(digits_int("n"), day_month_year("d").cast("string"), class_list("c")).collect()
    assert [tuple(r) for r in got] == [
        (12, "2018-05-31", ["ENER", "PHYS"]),
        (None, "2020-02-01", [""]),
        (None, None, ["MEDI"]),
        (None, None, ["A", "b"]),
        (None, None, ["X", "Y"]),
    ]


def test_hand_worked_scores(spark):
    # One paper per class; the other rows only set the maxima.
    rows = [
        ("1", "15/12/2018", "1", "2", "15", "71", "['ARTS']", "f"),
        ("2", "15/12/2018", "1", "2305", "166", "353", "['ZZZZ']", "f"),
    ]
    got = {r.class_code: r.total_score for r in scoring.score_quarterly(features(spark, rows)).collect()}
    assert got["ARTS"] == pytest.approx(0.7646)


def test_duplicates_and_order_do_not_matter(spark):
    rows = [
        ("1", "01/01/2020", "1", "3", "10", "20", "['A', 'B']", "f"),
        ("2", "01/04/2020", "1.5", "5", None, "7", "['B']", "f"),
        ("3", None, "1.0", "2", "4", "", "[]", "f"),
        ("4", "05/05/2021", "1", "7", "N/A", "9", "C", "f"),
    ]
    base = scoring.score_quarterly(features(spark, rows)).collect()
    doubled = scoring.score_quarterly(features(spark, list(reversed(rows)) + rows[:2])).collect()
    assert_same_rows(base, doubled)
    by_key = {(r.class_code, r.year, r.quarter): r for r in base}
    # A null metric gives a null score but the paper still counts.
    assert by_key[("B", 2020, 2)].total_score is None and by_key[("B", 2020, 2)].paper_count == 1
    # No date gives a null period; [] gives the class ''.
    assert by_key[("", None, None)].paper_count == 1


def test_zero_maximum_gives_null_score(spark):
    rows = [("1", "01/01/2020", "1", "3", "0", "4", "['A']", "f"), ("2", "01/01/2020", "1", "1", "0", "2", "A", "f")]
    got = scoring.paper_scores(features(spark, rows)).collect()
    assert all(r.score is None for r in got)


def test_scores_stay_in_range(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/paper_features.parquet")
    scored = scoring.score_features(raw)
    bad = scored.where(F.col("score").isNotNull() & ((F.col("score") < 0) | (F.col("score") > 7 * F.col("source"))))
    assert bad.count() == 0


def test_strict_drops_incomplete_pairs(spark):
    rows = [("1", "01/01/2020", "1", "3", "10", "20", "['A']", "f"), ("2", "01/01/2020", "1", "3", None, "5", "['A']", "f")]
    got = scoring.score_quarterly_strict(features(spark, rows)).collect()
    assert [(r.class_code, r.paper_count) for r in got] == [("A", 1)]


def test_profiles(spark):
    rows = [
        ("1", "01/01/2020", "1", "3", "10", "20", "['A', 'B']", "f1"),
        ("1", "01/01/2020", "1", "3", "10", "20", "['A', 'B']", "f1"),
        ("2", None, "1", "3", "10", "20", "['A']", "f2"),
        ("N0007", "01/01/2020", "1.5", "3", "1", "2", "B", "f2"),
    ]
    df = features(spark, rows)
    assert tuple(scoring.dataset_counts(df).first()) == (4, 3, 2, 3)
    assert {tuple(r) for r in scoring.class_counts(df).collect()} == {("A", 2), ("B", 2)}
    assert scoring.max_assigned_id(df).first().max_id == 7
    assert {tuple(r) for r in scoring.file_maxima(df).collect()} == {("f1", 10, 20, 3), ("f2", 10, 20, 3)}


@pytest.mark.parametrize("name, sql", [
    ("quarterly", scoring_sql.QUARTERLY_SCORES_SQL),
    ("strict", scoring_sql.QUARTERLY_SCORES_STRICT_SQL),
    ("by_file", scoring_sql.QUARTERLY_SCORES_BY_FILE_SQL),
    ("papers", scoring_sql.PAPER_SCORES_SQL),
    ("class_counts", scoring_sql.CLASS_COUNTS_SQL),
    ("top_papers", scoring_sql.TOP_PAPERS_SQL),
    ("dataset", scoring_sql.DATASET_COUNTS_SQL),
    ("clean", scoring_sql.CLEAN_FEATURES_SQL),
])
def test_matches_reference_sql(spark, data_root, name, sql):
    folder = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{folder}/paper_features.parquet")
    ops = {
        "quarterly": lambda: scoring.score_quarterly(raw),
        "strict": lambda: scoring.score_quarterly_strict(raw),
        "by_file": lambda: scoring.score_quarterly(raw, ["source_file"]).select(
            "source_file", *scoring.TOTALS_COLUMNS),
        "papers": lambda: scoring.paper_scores(raw),
        "class_counts": lambda: scoring.class_counts(raw),
        "top_papers": lambda: scoring.top_papers(raw),
        "dataset": lambda: scoring.dataset_counts(raw),
        "clean": lambda: feat.clean_features(raw),
    }
    assert_same_rows(ops[name]().collect(), duckdb_rows(folder, sql))


def test_score_job_on_missing_input_writes_nothing(spark, scratch):
    import os

    from citelens.plans import jobs_features

    out = jobs_features.score_quarterly_files(spark, f"{scratch}/absent", f"{scratch}/totals")
    assert out.count() == 0 and not os.path.exists(f"{scratch}/totals")
