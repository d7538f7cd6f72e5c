-- Which payload fields occur in each event type, with which JSON types and between which days.
-- Reads the raw lines table archive_lines(source_file, value).
WITH raw AS (
    SELECT source_file, value,
           strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 1)
                    || ' ' || regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 2),
                    '%Y-%m-%d %H') AS file_hour,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM archive_lines
),
parsed AS (
    SELECT json_extract_string(j, '$.type') AS type,
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           j->'$.payload' AS payload,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR'
),
events AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY file_hour NULLS LAST, value) = 1
),
fields AS (
    SELECT e.rowid_, e.type, CAST(e.event_time AS DATE) AS day,
           regexp_replace(regexp_replace(substr(t.fullkey, 2), '\[[0-9]+\]', '[]', 'g'), '^\.', '') AS path,
           CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM events WHERE payload IS NOT NULL) e, json_tree(e.payload) t
    WHERE t.fullkey <> '$'
),
totals AS (
    SELECT type, count(*) AS type_events FROM events GROUP BY type
)
SELECT f.type, f.path, f.json_type, count(DISTINCT f.rowid_) AS events, any_value(t.type_events) AS type_events,
       min(f.day) AS first_day, max(f.day) AS last_day
FROM fields f JOIN totals t USING (type)
GROUP BY f.type, f.path, f.json_type
