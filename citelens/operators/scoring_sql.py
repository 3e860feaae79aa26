"""Reference SQL (DuckDB dialect) for the scoring and profile operators.

Each constant states, over a view named after the input table, what the
matching operator returns.  The test suite runs them with DuckDB and
compares the rows with the Spark results.
"""

# Typed, de-duplicated papers; shared by the statements below.
TYPED_PAPERS = r"""
typed AS (
  SELECT id, source_file,
    try_strptime(publicDate, '%d/%m/%Y')::DATE AS public_date,
    TRY_CAST(source AS DOUBLE) AS source,
    CASE WHEN regexp_full_match(regexp_replace(coAuthorship, '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(coAuthorship, '^\s+|\s+$', '', 'g') AS INTEGER) END AS a,
    CASE WHEN regexp_full_match(regexp_replace(citationCount, '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(citationCount, '^\s+|\s+$', '', 'g') AS INTEGER) END AS c,
    CASE WHEN regexp_full_match(regexp_replace(refCount, '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(refCount, '^\s+|\s+$', '', 'g') AS INTEGER) END AS r,
    string_split_regex(regexp_replace(Class, '[\[\]'']', '', 'g'), ',\s*') AS classes
  FROM (SELECT DISTINCT ON (id) * FROM paper_features)
)"""

_SCORE = """round(source * (0.4 * (c / NULLIF(mc, 0) * 10) + 0.2 * (r / NULLIF(mr, 0) * 10)
                      + 0.1 * (a / NULLIF(ma, 0) * 10)), 4)"""

QUARTERLY_SCORES_SQL = f"""
WITH {TYPED_PAPERS},
m AS (SELECT max(c) mc, max(r) mr, max(a) ma FROM typed),
pairs AS (SELECT unnest(classes) AS class_code, public_date, {_SCORE} AS score FROM typed, m)
SELECT class_code, year(public_date)::INTEGER AS year, quarter(public_date)::INTEGER AS quarter,
       round(sum(score), 4) AS total_score, count(*)::BIGINT AS paper_count
FROM pairs GROUP BY ALL
"""

QUARTERLY_SCORES_STRICT_SQL = f"""
WITH {TYPED_PAPERS},
m AS (SELECT max(c) mc, max(r) mr, max(a) ma FROM typed),
pairs AS (SELECT unnest(classes) AS class_code, public_date, source, a, c, r, {_SCORE} AS score FROM typed, m)
SELECT class_code, year(public_date)::INTEGER AS year, quarter(public_date)::INTEGER AS quarter,
       round(sum(score), 4) AS total_score, count(*)::BIGINT AS paper_count
FROM pairs
WHERE public_date IS NOT NULL AND source IS NOT NULL AND a IS NOT NULL AND c IS NOT NULL
  AND r IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
"""

QUARTERLY_SCORES_BY_FILE_SQL = f"""
WITH {TYPED_PAPERS},
m AS (SELECT source_file, max(c) mc, max(r) mr, max(a) ma FROM typed GROUP BY source_file),
pairs AS (SELECT t.source_file, unnest(classes) AS class_code, public_date, {_SCORE} AS score
          FROM typed t JOIN m USING (source_file))
SELECT source_file, class_code, year(public_date)::INTEGER AS year, quarter(public_date)::INTEGER AS quarter,
       round(sum(score), 4) AS total_score, count(*)::BIGINT AS paper_count
FROM pairs GROUP BY ALL
"""

PAPER_SCORES_SQL = f"""
WITH {TYPED_PAPERS},
m AS (SELECT max(c) mc, max(r) mr, max(a) ma FROM typed)
SELECT id, {_SCORE} AS score FROM typed, m
"""

FILE_MAXIMA_SQL = f"""
WITH {TYPED_PAPERS}
SELECT source_file, max(c) AS max_citations, max(r) AS max_references, max(a) AS max_authors
FROM typed GROUP BY source_file
"""

CLASS_COUNTS_SQL = f"""
WITH {TYPED_PAPERS}
SELECT class_code, count(DISTINCT id)::BIGINT AS paper_count
FROM (SELECT id, unnest(classes) AS class_code FROM typed) GROUP BY class_code
"""

DATASET_COUNTS_SQL = f"""
WITH {TYPED_PAPERS}
SELECT (SELECT count(*) FROM paper_features)::BIGINT AS rows_received,
       (SELECT count(DISTINCT id) FROM paper_features)::BIGINT AS papers,
       (SELECT count(DISTINCT k) FROM (SELECT unnest(classes) AS k FROM typed))::BIGINT AS classes,
       (SELECT count(*) FROM (SELECT DISTINCT id, unnest(classes) FROM typed
                              WHERE public_date IS NOT NULL AND source IS NOT NULL
                                AND a IS NOT NULL AND c IS NOT NULL AND r IS NOT NULL))::BIGINT AS complete_pairs
"""

CLEAN_FEATURES_SQL = f"""
WITH {TYPED_PAPERS}
SELECT id, public_date, year(public_date)::INTEGER AS year, quarter(public_date)::INTEGER AS quarter,
       source, a AS co_authorship, c AS citation_count, r AS ref_count, classes, source_file
FROM typed
"""

MAX_ASSIGNED_ID_SQL = r"""
SELECT coalesce(max(TRY_CAST(substr(id, 2) AS BIGINT)) FILTER (WHERE regexp_full_match(id, 'N[0-9]+')), 0)::BIGINT
       AS max_id
FROM paper_features
"""

FEATURE_FILES_SQL = """
SELECT id, publicDate, source, coAuthorship, citationCount, refCount, Class, source_file FROM paper_features
"""

EXPORTED_FEATURES_SQL = f"""
WITH {TYPED_PAPERS}
SELECT id, strftime(public_date, '%d/%m/%Y') AS publicDate, source::VARCHAR AS source,
       a::VARCHAR AS coAuthorship, c::VARCHAR AS citationCount, r::VARCHAR AS refCount,
       '[''' || array_to_string(classes, ''', ''') || ''']' AS Class
FROM typed
"""

TOP_PAPERS_SQL = f"""
WITH {TYPED_PAPERS},
m AS (SELECT max(c) mc, max(r) mr, max(a) ma FROM typed),
pairs AS (SELECT DISTINCT unnest(classes) AS class_code, year(public_date)::INTEGER AS year, id, {_SCORE} AS score, c FROM typed, m)
SELECT class_code, year, (row_number() OVER best)::INTEGER AS rank, id, score, c AS citation_count
FROM pairs WHERE year IS NOT NULL AND score IS NOT NULL
WINDOW best AS (PARTITION BY class_code, year ORDER BY score DESC, id)
QUALIFY row_number() OVER best <= 10
"""
