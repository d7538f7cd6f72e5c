-- For each open issue, the most similar earlier title of its repository: every two issues of a repository are compared.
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
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.payload.action') AS action,
           CASE WHEN json_type(j, '$.payload.issue.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.issue.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.issue.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.payload.issue.id') AS BIGINT) END AS issue_id,
           json_extract_string(j, '$.payload.issue.title') AS title,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'IssuesEvent'
),
events AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY file_hour NULLS LAST, value) = 1
),
states AS (
    SELECT issue_id,
           arg_max_null(repo_id, (event_time, id)) AS repo_id,
           arg_max_null(title, (event_time, id)) AS title,
           arg_max_null(action, (event_time, id)) FILTER (WHERE action IN ('opened', 'reopened', 'closed')) AS last_action,
           min(event_time) FILTER (WHERE action = 'opened') AS opened_time
    FROM events WHERE issue_id IS NOT NULL AND event_time IS NOT NULL GROUP BY issue_id
),
issues AS (
    SELECT *, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM states WHERE repo_id IS NOT NULL AND title IS NOT NULL AND opened_time IS NOT NULL
),
pairs AS (
    SELECT a.issue_id, a.repo_id, b.issue_id AS duplicate_of, b.opened_time,
           len(list_intersect(a.words, b.words)) AS common, len(a.words) + len(b.words) - common AS both_words
    FROM issues a JOIN issues b ON a.repo_id = b.repo_id AND (b.opened_time, b.issue_id) < (a.opened_time, a.issue_id)
    WHERE a.last_action IN ('opened', 'reopened') AND len(a.words) > 0 AND len(b.words) > 0
)
SELECT issue_id, repo_id, duplicate_of, common / both_words AS similarity
FROM pairs
WHERE common * 5 >= both_words * 3
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY common / both_words DESC, opened_time, duplicate_of) = 1
