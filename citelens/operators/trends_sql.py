"""Reference SQL (DuckDB dialect) for the trend operators over quarterly_totals."""

# Rows with a period and class, identical repeats once, summed per cell.
_CELLS = """
present AS (SELECT DISTINCT * FROM quarterly_totals
            WHERE year IS NOT NULL AND quarter IS NOT NULL AND class_code IS NOT NULL),
cells AS (SELECT series, class_code, year, quarter, round(sum(total_score), 4) AS total_score,
                 sum(paper_count)::BIGINT AS paper_count
          FROM present GROUP BY ALL)"""

_W = "OVER (PARTITION BY series, class_code ORDER BY year, quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

# Quarters 2018 Q1 to 2023 Q4.
_GRID = """
grid AS (SELECT (i // 4)::INTEGER AS year, (i % 4 + 1)::INTEGER AS quarter
         FROM range(2018 * 4, 2023 * 4 + 4) t(i))"""

CUMULATIVE_QUARTERLY_SQL = f"""
WITH {_CELLS}
SELECT *, CASE WHEN total_score IS NOT NULL THEN round(sum(total_score) {_W}, 4) END AS cumulative_total_score
FROM cells
"""

FORWARD_FILL_SQL = f"""
WITH {_CELLS}, {_GRID},
dense AS (SELECT g.series, g.class_code, g.year, g.quarter, c.total_score, c.paper_count
          FROM (SELECT DISTINCT series, class_code, grid.year, grid.quarter
                FROM cells, grid) g
          LEFT JOIN cells c USING (series, class_code, year, quarter)),
filled AS (SELECT series, class_code, year, quarter, paper_count,
                  last_value(total_score IGNORE NULLS) {_W} AS total_score FROM dense)
SELECT series, class_code, year, quarter, total_score, paper_count,
       CASE WHEN total_score IS NOT NULL THEN round(sum(total_score) {_W}, 4) END AS cumulative_total_score
FROM filled
"""

ZERO_FILL_SQL = f"""
WITH {_CELLS}, {_GRID},
dense AS (SELECT g.series, g.class_code, g.year, g.quarter, coalesce(c.total_score, 0.0) AS total_score,
                 c.paper_count
          FROM (SELECT DISTINCT series, class_code, grid.year, grid.quarter FROM cells, grid) g
          LEFT JOIN cells c USING (series, class_code, year, quarter))
SELECT series, class_code, year, quarter, total_score, paper_count,
       round(sum(total_score) {_W}, 4) AS cumulative_total_score
FROM dense
"""

MERGE_TRENDS_SQL = f"""
WITH {_CELLS},
cum AS (SELECT *, CASE WHEN total_score IS NOT NULL THEN sum(total_score) {_W} END AS cumulative_total_score
        FROM cells)
SELECT class_code, year, quarter, round(coalesce(sum(total_score), 0), 4) AS total_score,
       coalesce(sum(paper_count), 0)::BIGINT AS paper_count,
       round(coalesce(sum(cumulative_total_score), 0), 4) AS cumulative_total_score
FROM cum GROUP BY ALL
"""

YEARLY_SCORES_SQL = """
SELECT origin, class_code, year, round(coalesce(sum(total_score), 0), 4) AS total_score
FROM (SELECT DISTINCT * FROM quarterly_totals
      WHERE year IS NOT NULL AND quarter IS NOT NULL AND class_code IS NOT NULL)
GROUP BY ALL
"""

CUMULATIVE_YEARLY_SQL = f"""
WITH y AS ({YEARLY_SCORES_SQL})
SELECT origin, class_code, year, total_score,
       round(sum(total_score) OVER (PARTITION BY origin, class_code ORDER BY year
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 4) AS cumulative_score
FROM y
"""

PERIOD_KEYS_SQL = """
SELECT DISTINCT year, quarter, year::VARCHAR || '.' || quarter::VARCHAR AS period_label,
       (year * 10 + quarter)::INTEGER AS period_sort, year AS label_year
FROM quarterly_totals WHERE year IS NOT NULL AND quarter IS NOT NULL
"""

SORTED_TRENDS_SQL = """
SELECT series, class_code, year, quarter, total_score, paper_count
FROM (SELECT DISTINCT * FROM quarterly_totals
      WHERE year IS NOT NULL AND quarter IS NOT NULL AND class_code IS NOT NULL)
ORDER BY series, class_code, year, quarter
"""

TREND_REPORT_SQL = f"""
WITH present AS (SELECT DISTINCT * FROM quarterly_totals
                 WHERE year IS NOT NULL AND quarter IS NOT NULL AND class_code IS NOT NULL),
side AS (SELECT origin, class_code, year, quarter, sum(total_score) AS total_score
         FROM present GROUP BY ALL),
{_GRID.strip()},
rec AS (SELECT k.class_code, grid.year, grid.quarter,
               last_value(s.total_score IGNORE NULLS) OVER (PARTITION BY k.class_code ORDER BY grid.year, grid.quarter
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_score
        FROM (SELECT DISTINCT class_code FROM side WHERE origin = 'records') k CROSS JOIN grid
        LEFT JOIN (SELECT * FROM side WHERE origin = 'records') s
          ON s.class_code = k.class_code AND s.year = grid.year AND s.quarter = grid.quarter),
art AS (SELECT class_code, year, quarter, total_score FROM side WHERE origin = 'articles'),
merged AS (SELECT class_code, year, quarter, coalesce(sum(total_score), 0) AS total_score
           FROM (SELECT * FROM rec UNION ALL SELECT * FROM art) GROUP BY ALL)
SELECT class_code, year, round(sum(total_score), 4) AS total_score FROM merged GROUP BY ALL
"""

TREND_CSV_SQL = f"""
WITH {_CELLS}
SELECT series, class_code, year::VARCHAR || '.' || quarter::VARCHAR AS period_label, total_score, paper_count,
       CASE WHEN total_score IS NOT NULL THEN round(sum(total_score) {_W}, 4) END AS cumulative_total_score
FROM cells
"""
