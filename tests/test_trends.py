import pytest

from citelens.operators import trends, trends_sql
from tests.helpers import assert_same_rows, duckdb_rows

COLS = "series string, origin string, class_code string, year int, quarter int, total_score double, paper_count long"


def totals(spark, rows):
    """Delivered quarterly totals made up for the tests."""
    return spark.createDataFrame(rows, COLS)


def small_grid(spark):
    return ((2020, 1), (2020, 4))


def test_forward_fill_example(spark):
    # Quarters gap, 2, gap, 5 fill to null, 2, 2, 5 and accumulate to null, 2, 4, 9.
    rows = [("s", "records", "A", 2020, 2, 2.0, 1), ("s", "records", "A", 2020, 4, 5.0, 3)]
    got = trends.forward_fill_scores(totals(spark, rows), small_grid(spark)).orderBy("quarter").collect()
    assert [r.total_score for r in got] == [None, 2.0, 2.0, 5.0]
    assert [r.cumulative_total_score for r in got] == [None, 2.0, 4.0, 9.0]
    assert [r.paper_count for r in got] == [None, 1, None, 3]


def test_zero_fill_example(spark):
    rows = [("s", "records", "A", 2020, 2, 2.0, 1), ("s", "records", "A", 2020, 4, 5.0, 3)]
    got = trends.zero_fill_cumulative(totals(spark, rows), small_grid(spark)).orderBy("quarter").collect()
    assert [r.cumulative_total_score for r in got] == [0.0, 2.0, 2.0, 7.0]


def test_cumulative_skips_null_rows_and_drops_repeats(spark):
    rows = [("s", "records", "A", 2020, 1, 1.0, 1), ("s", "records", "A", 2020, 1, 1.0, 1),
            ("s", "records", "A", 2020, 2, None, 2), ("s", "records", "A", 2020, 3, 3.0, 1),
            ("s", "records", None, 2020, 3, 3.0, 1), ("s", "records", "A", None, None, 9.0, 1)]
    got = trends.cumulative_quarterly(totals(spark, rows)).orderBy("quarter").collect()
    assert [r.cumulative_total_score for r in got] == [1.0, None, 4.0]
    assert got[-1].cumulative_total_score == pytest.approx(sum(r.total_score or 0 for r in got))


def test_merge_sums_running_totals(spark):
    rows = [("a", "records", "A", 2020, 1, 1.0, 1), ("a", "records", "A", 2020, 2, 1.0, 1),
            ("b", "articles", "A", 2020, 1, 5.0, 2)]
    got = {(r.year, r.quarter): r for r in trends.merge_trends(totals(spark, rows)).collect()}
    assert got[(2020, 1)].cumulative_total_score == 6.0
    # Series b has no row in quarter 2, so the summed running total falls.
    assert got[(2020, 2)].cumulative_total_score == 2.0


def test_grid_is_inclusive_and_empty_when_reversed(spark):
    assert trends.quarter_grid(spark).count() == 24
    assert trends.quarter_grid(spark, (2021, 1), (2020, 1)).count() == 0
    cells = totals(spark, [("s", "records", "A", 2020, 2, 2.0, 1)]).select(
        "series", "class_code", "year", "quarter", "total_score", "paper_count")
    assert trends.densify(cells).count() == 24
    assert trends.densify(cells, ((2021, 1), (2020, 1))).count() == 0


def test_period_keys(spark):
    rows = [("s", "records", "A", 2020, 1, 1.0, 1), ("s", "records", "A", 2020, 4, 1.0, 1)]
    got = sorted(tuple(r) for r in trends.period_keys(totals(spark, rows)).collect())
    assert got == [(2020, 1, "2020.1", 20201, 2020), (2020, 4, "2020.4", 20204, 2020)]


def test_sort_order(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/quarterly_totals.parquet")
    rows = trends.sort_trends(df).collect()
    keys = [(r.series, r.class_code, r.year, r.quarter) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["cumulative", "forward", "zero", "merge", "yearly", "cum_yearly", "report"])
def test_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    df = spark.read.parquet(f"{folder}/quarterly_totals.parquet")
    grid = trends.DEFAULT_QUARTERS
    cols = ["series", "class_code", "year", "quarter", "total_score", "paper_count", "cumulative_total_score"]
    cases = {
        "cumulative": (lambda: trends.cumulative_quarterly(df).select(*cols), trends_sql.CUMULATIVE_QUARTERLY_SQL),
        "forward": (lambda: trends.forward_fill_scores(df, grid).select(*cols), trends_sql.FORWARD_FILL_SQL),
        "zero": (lambda: trends.zero_fill_cumulative(df, grid).select(*cols), trends_sql.ZERO_FILL_SQL),
        "merge": (lambda: trends.merge_trends(df).select(*cols[1:]), trends_sql.MERGE_TRENDS_SQL),
        "yearly": (lambda: trends.yearly_scores(df).select("origin", "class_code", "year", "total_score"),
                   trends_sql.YEARLY_SCORES_SQL),
        "cum_yearly": (lambda: trends.cumulative_yearly(df).select(
            "origin", "class_code", "year", "total_score", "cumulative_score"), trends_sql.CUMULATIVE_YEARLY_SQL),
        "report": (lambda: trends.trend_report(df, grid)[1], trends_sql.TREND_REPORT_SQL),
    }
    op, sql = cases[name]
    assert_same_rows(op().collect(), duckdb_rows(folder, sql))


def test_merge_can_recompute_running_totals(spark):
    rows = [("a", "records", "A", 2020, 1, 1.0, 1), ("a", "records", "A", 2020, 2, 1.0, 1),
            ("b", "articles", "A", 2020, 1, 5.0, 2)]
    got = {(r.year, r.quarter): r.cumulative_total_score
           for r in trends.merge_trends(totals(spark, rows), recompute_cumulative=True).collect()}
    assert got == {(2020, 1): 6.0, (2020, 2): 7.0}


def test_preview_and_union(spark):
    a = totals(spark, [("s", "records", "B", 2020, 1, 1.0, 1), ("s", "records", "A", 2020, 1, 2.0, 1)])
    b = a.drop("origin")
    assert trends.union_series(a, b).count() == 4
    assert [r.class_code for r in trends.preview(a, 1, ["class_code"]).collect()] == ["A"]
