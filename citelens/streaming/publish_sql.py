"""Reference SQL (DuckDB dialect) for publishing record papers, over a view ``paper_features``."""

RECORD_MESSAGES_SQL = r"""
SELECT 'records-' || regexp_extract(source_file, '^features_records_([0-9]+)\.csv$', 1) AS topic,
       to_json(struct_pack(
         id := id, publicDate := publicDate, source := TRY_CAST(source AS DOUBLE),
         coAuthorship := CASE WHEN regexp_full_match(trim(coAuthorship), '[0-9]+')
                              THEN TRY_CAST(trim(coAuthorship) AS INTEGER) END,
         citationCount := CASE WHEN regexp_full_match(trim(citationCount), '[0-9]+')
                               THEN TRY_CAST(trim(citationCount) AS INTEGER) END,
         refCount := CASE WHEN regexp_full_match(trim(refCount), '[0-9]+')
                          THEN TRY_CAST(trim(refCount) AS INTEGER) END,
         "Class" := string_split_regex(regexp_replace("Class", '[\[\]'']', '', 'g'), ',\s*')))::VARCHAR AS value
FROM (SELECT DISTINCT ON (id) * FROM paper_features)
WHERE regexp_full_match(source_file, 'features_records_[0-9]+\.csv')
"""
