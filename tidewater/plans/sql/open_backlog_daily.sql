-- Issues and pull requests open at the end of each day, per repository.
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
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.payload.action') AS action,
           CASE WHEN json_type(j, '$.payload.issue.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.issue.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.issue.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.payload.issue.id') AS BIGINT) END AS issue_id,
           CASE WHEN json_type(j, '$.payload.pull_request.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.pull_request.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.pull_request.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.payload.pull_request.id') AS BIGINT) END AS pr_id,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') IN ('IssuesEvent', 'PullRequestEvent')
),
events AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY file_hour NULLS LAST, value) = 1
),
changes AS (
    SELECT type, CASE WHEN type = 'PullRequestEvent' THEN pr_id ELSE issue_id END AS item, event_time, id, repo_id,
           action IN ('opened', 'reopened') AS open
    FROM events
    WHERE action IN ('opened', 'reopened', 'closed', 'merged') AND event_time IS NOT NULL AND repo_id IS NOT NULL AND item IS NOT NULL
),
spans AS (
    SELECT *, CAST(event_time AS DATE) AS since,
           CAST(lead(event_time) OVER (PARTITION BY type, item ORDER BY event_time, id NULLS FIRST) AS DATE) AS until
    FROM changes
),
days AS (
    SELECT repo_id, CAST(unnest(generate_series(min(since), (SELECT max(since) FROM spans), INTERVAL 1 DAY)) AS DATE) AS day
    FROM spans GROUP BY repo_id
)
SELECT d.repo_id, d.day,
       count(*) FILTER (WHERE s.type = 'IssuesEvent') AS open_issues,
       count(*) FILTER (WHERE s.type = 'PullRequestEvent') AS open_prs
FROM days d LEFT JOIN spans s ON s.repo_id = d.repo_id AND s.open AND s.since <= d.day AND (s.until IS NULL OR s.until > d.day)
GROUP BY d.repo_id, d.day
