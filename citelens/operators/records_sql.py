"""Reference SQL (DuckDB dialect) for the archive member listing, over a view ``record_files``."""

USABLE_RECORD_FILES_SQL = """
SELECT DISTINCT archive, name, regexp_extract(name, '[^/]*$') AS id, year, octet_length(content)::BIGINT AS n_bytes
FROM record_files
WHERE NOT contains(name, '__MACOSX') AND NOT ends_with(name, '.DS_Store') AND octet_length(content) > 0
"""
