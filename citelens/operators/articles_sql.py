"""Reference SQL (DuckDB dialect) for the listing work tables, over a view ``page_fetches``."""

from citelens.operators.articles import REQUESTED_SUBJECTS, REQUESTED_YEARS, SUBJECT_CLASSES, UNKNOWN_CLASS

_MAP = ", ".join(f"('{s}', '{c}')" for s, c in SUBJECT_CLASSES.items())

SUBJECT_CLASS_SQL = f"""
SELECT s.subject, coalesce(m.class_code, '{UNKNOWN_CLASS}') AS class_code
FROM (SELECT DISTINCT subject FROM page_fetches WHERE subject IS NOT NULL) s
LEFT JOIN (VALUES {_MAP}) m(subject, class_code) USING (subject)
"""

_SUBJECTS = ", ".join(f"('{s}')" for s in REQUESTED_SUBJECTS)

PENDING_LISTINGS_SQL = f"""
SELECT r.subject, r.year
FROM (SELECT s.subject, y.year::INTEGER AS year
      FROM (VALUES {_SUBJECTS}) s(subject), range({REQUESTED_YEARS[0]}, {REQUESTED_YEARS[-1] + 1}) y(year)) r
WHERE NOT EXISTS (SELECT 1 FROM page_fetches p
                  WHERE p.subject = r.subject AND p.year = r.year AND p.status = 200
                    AND p.html IS NOT NULL AND p.html <> '')
"""
