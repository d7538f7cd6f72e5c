-- For each repository, the ten most liked by the same people: every two repositories of every user are compared.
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
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'WatchEvent'
),
events AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY file_hour NULLS LAST, value) = 1
),
stars AS (
    SELECT DISTINCT repo_id, user_id FROM events WHERE repo_id IS NOT NULL AND user_id IS NOT NULL
),
liked AS (
    SELECT repo_id, count(*) AS people FROM stars GROUP BY repo_id
),
pairs AS (
    SELECT a.repo_id, b.repo_id AS similar_repo_id, count(*) AS shared
    FROM stars a JOIN stars b ON a.user_id = b.user_id AND a.repo_id <> b.repo_id
    GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
    SELECT p.repo_id, p.similar_repo_id, p.shared, p.shared / (x.people + y.people - p.shared) AS similarity
    FROM pairs p JOIN liked x ON x.repo_id = p.repo_id JOIN liked y ON y.repo_id = p.similar_repo_id
)
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, similar_repo_id) AS rank, similar_repo_id, shared, similarity
FROM scored
QUALIFY rank <= 10
