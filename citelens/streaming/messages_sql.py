"""Reference SQL (DuckDB dialect) for message decoding, over a view ``feature_messages``."""

# Feature objects of every message: a UTF-8 JSON object, or the object elements of an array.
_ITEMS = """
m AS (SELECT topic, "partition", "offset", "timestamp", value, try(json(try(decode(value)))) AS j
      FROM feature_messages),
items AS (
  SELECT topic, "partition", "offset", "timestamp", 0 AS pos, j AS o FROM m WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp", i AS pos, json_extract(j, '$[' || i || ']') AS o
  FROM m, range(0, CAST(json_array_length(j) AS BIGINT)) t(i)
  WHERE json_type(j) = 'ARRAY' AND json_type(json_extract(j, '$[' || i || ']')) = 'OBJECT'
)"""

MESSAGE_REJECTS_SQL = f"""
WITH {_ITEMS},
counted AS (SELECT topic, "partition", "offset", count(*) AS n FROM items GROUP BY ALL)
SELECT m.topic, m."partition", m."offset",
       CASE WHEN m.value IS NULL THEN 'null_value' WHEN m.j IS NULL THEN 'invalid_json' ELSE 'no_feature' END AS reason
FROM m LEFT JOIN counted c USING (topic, "partition", "offset")
WHERE c.n IS NULL
"""

STREAM_CLASS_COUNTS_SQL = f"""
WITH {_ITEMS},
latest AS (
  SELECT json_extract_string(o, '$.id') AS id,
         max_by(o, struct_pack(ts := "timestamp", p := "partition", off := "offset", pos := pos)) AS o
  FROM items WHERE json_extract_string(o, '$.id') IS NOT NULL GROUP BY 1
),
classes AS (
  SELECT id, CASE WHEN json_type(o, '$.Class') = 'ARRAY' THEN
                    CASE WHEN json_array_length(o, '$.Class') = 0 THEN ['']
                         ELSE json_extract_string(o, '$.Class[*]') END
                  WHEN json_type(o, '$.Class') = 'VARCHAR' THEN [json_extract_string(o, '$.Class')] END AS cls
  FROM latest
)
SELECT class_code, count(DISTINCT id)::BIGINT AS paper_count
FROM (SELECT id, unnest(cls) AS class_code FROM classes) GROUP BY class_code
"""

# Typed fields of one feature object ``o``.
_TYPED = """
json_extract_string(o, '$.id') AS id,
try_strptime(json_extract_string(o, '$.publicDate'), '%d/%m/%Y')::DATE AS public_date,
TRY_CAST(json_extract_string(o, '$.source') AS DOUBLE) AS source,
CASE WHEN regexp_full_match(json_extract_string(o, '$.coAuthorship'), '[0-9]+')
     THEN TRY_CAST(json_extract_string(o, '$.coAuthorship') AS INTEGER) END AS co_authorship,
CASE WHEN regexp_full_match(json_extract_string(o, '$.citationCount'), '[0-9]+')
     THEN TRY_CAST(json_extract_string(o, '$.citationCount') AS INTEGER) END AS citation_count,
CASE WHEN regexp_full_match(json_extract_string(o, '$.refCount'), '[0-9]+')
     THEN TRY_CAST(json_extract_string(o, '$.refCount') AS INTEGER) END AS ref_count"""

DECODED_MESSAGES_SQL = f"""
WITH {_ITEMS}
SELECT topic, "partition", "offset", pos::INTEGER AS pos, {_TYPED},
       CASE WHEN json_type(o, '$.Class') = 'ARRAY' THEN
              CASE WHEN json_array_length(o, '$.Class') = 0 THEN ['']
                   ELSE json_extract_string(o, '$.Class[*]') END
            WHEN json_type(o, '$.Class') = 'VARCHAR' THEN [json_extract_string(o, '$.Class')] END AS classes
FROM items
"""

RECORD_TOPICS_SQL = f"""
WITH {_ITEMS}
SELECT CAST(substr(topic, 9, 4) AS INTEGER) AS topic_year, "partition", "offset",
       json_extract_string(o, '$.id') AS id,
       try_strptime(json_extract_string(o, '$.publicDate'), '%d/%m/%Y')::DATE AS public_date,
       CASE WHEN regexp_full_match(json_extract_string(o, '$.coAuthorship'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(o, '$.coAuthorship') AS INTEGER) END AS co_authorship,
       CASE WHEN regexp_full_match(json_extract_string(o, '$.citationCount'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(o, '$.citationCount') AS INTEGER) END AS citation_count,
       CASE WHEN regexp_full_match(json_extract_string(o, '$.refCount'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(o, '$.refCount') AS INTEGER) END AS ref_count
FROM items WHERE regexp_full_match(topic, 'records-[0-9]{{4}}')
"""

LATEST_MESSAGE_PER_PAPER_SQL = f"""
WITH {_ITEMS},
keyed AS (SELECT json_extract_string(o, '$.id') AS id, topic, "partition", "offset", "timestamp", pos,
                 CASE WHEN regexp_full_match(json_extract_string(o, '$.citationCount'), '[0-9]+')
                      THEN TRY_CAST(json_extract_string(o, '$.citationCount') AS INTEGER) END AS citation_count
          FROM items WHERE json_extract_string(o, '$.id') IS NOT NULL),
best AS (SELECT id, max_by(struct_pack(topic := topic, p := "partition", off := "offset", ts := "timestamp",
                                       c := citation_count),
                           struct_pack(ts := "timestamp", p := "partition", off := "offset", pos := pos)) AS b
         FROM keyed GROUP BY id)
SELECT id, b.topic AS topic, b.p AS "partition", b.off AS "offset", b.ts::TIMESTAMP AS "timestamp",
       b.c AS citation_count
FROM best
"""

_LATEST_STREAMED = """
streamed AS (
  SELECT id, 'stream' AS origin, b.public_date, b.source, b.co_authorship, b.citation_count, b.ref_count, b.classes
  FROM (SELECT json_extract_string(o, '$.id') AS id,
               max_by(struct_pack(public_date := try_strptime(json_extract_string(o, '$.publicDate'), '%d/%m/%Y')::DATE,
                                  source := TRY_CAST(json_extract_string(o, '$.source') AS DOUBLE),
                                  co_authorship := CASE WHEN regexp_full_match(json_extract_string(o, '$.coAuthorship'), '[0-9]+')
                                                        THEN TRY_CAST(json_extract_string(o, '$.coAuthorship') AS INTEGER) END,
                                  citation_count := CASE WHEN regexp_full_match(json_extract_string(o, '$.citationCount'), '[0-9]+')
                                                         THEN TRY_CAST(json_extract_string(o, '$.citationCount') AS INTEGER) END,
                                  ref_count := CASE WHEN regexp_full_match(json_extract_string(o, '$.refCount'), '[0-9]+')
                                                    THEN TRY_CAST(json_extract_string(o, '$.refCount') AS INTEGER) END,
                                  classes := CASE WHEN json_type(o, '$.Class') = 'ARRAY' THEN
                                                    CASE WHEN json_array_length(o, '$.Class') = 0 THEN ['']
                                                         ELSE json_extract_string(o, '$.Class[*]') END
                                                  WHEN json_type(o, '$.Class') = 'VARCHAR'
                                                    THEN [json_extract_string(o, '$.Class')] END),
                      struct_pack(ts := "timestamp", p := "partition", off := "offset", pos := pos)) AS b
        FROM items WHERE json_extract_string(o, '$.id') IS NOT NULL GROUP BY 1)
)
"""

UNION_FEATURE_SOURCES_SQL = f"""
WITH {_ITEMS},
{_LATEST_STREAMED},
files AS (
  SELECT id, 'file' AS origin, try_strptime(publicDate, '%d/%m/%Y')::DATE AS public_date,
         TRY_CAST(source AS DOUBLE) AS source,
         CASE WHEN regexp_full_match(trim(coAuthorship), '[0-9]+') THEN TRY_CAST(trim(coAuthorship) AS INTEGER) END,
         CASE WHEN regexp_full_match(trim(citationCount), '[0-9]+') THEN TRY_CAST(trim(citationCount) AS INTEGER) END,
         CASE WHEN regexp_full_match(trim(refCount), '[0-9]+') THEN TRY_CAST(trim(refCount) AS INTEGER) END,
         string_split_regex(regexp_replace(Class, '[\\[\\]'']', '', 'g'), ',\\s*')
  FROM (SELECT DISTINCT ON (id) * FROM paper_features)
  WHERE id NOT IN (SELECT id FROM streamed)
)
SELECT * FROM streamed UNION ALL SELECT * FROM files
"""

REPLAYED_FEATURES_SQL = f"""
WITH {_ITEMS}
SELECT topic, "partition", "offset", pos::INTEGER AS pos,
       json_extract_string(o, '$.id') AS id, json_extract_string(o, '$.publicDate') AS "publicDate",
       json_extract_string(o, '$.source') AS source, json_extract_string(o, '$.coAuthorship') AS "coAuthorship",
       json_extract_string(o, '$.citationCount') AS "citationCount", json_extract_string(o, '$.refCount') AS "refCount",
       CASE WHEN json_type(o, '$.Class') = 'ARRAY' THEN json_extract(o, '$.Class')::VARCHAR
            ELSE json_extract_string(o, '$.Class') END AS "Class"
FROM items
"""

LATEST_FEATURES_SQL = f"""
WITH {_ITEMS},
{_LATEST_STREAMED}
SELECT id, public_date, source, co_authorship, citation_count, ref_count, classes FROM streamed
"""

STREAMED_QUARTERLY_SQL = f"""
WITH {_ITEMS},
{_LATEST_STREAMED},
maxima AS (SELECT max(citation_count) mc, max(ref_count) mr, max(co_authorship) ma FROM streamed),
pairs AS (SELECT unnest(classes) AS class_code, public_date,
                 round(source * (0.4 * (citation_count / NULLIF(mc, 0) * 10) + 0.2 * (ref_count / NULLIF(mr, 0) * 10)
                                 + 0.1 * (co_authorship / NULLIF(ma, 0) * 10)), 4) AS score
          FROM streamed, maxima)
SELECT class_code, year(public_date)::INTEGER AS year, quarter(public_date)::INTEGER AS quarter,
       round(sum(score), 4) AS total_score, count(*)::BIGINT AS paper_count
FROM pairs GROUP BY ALL
"""
