-- Pull requests that stayed open for 24 hours without a review, as of the latest of these events.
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
           CASE WHEN json_type(j, '$.payload.pull_request.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.pull_request.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.pull_request.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.payload.pull_request.id') AS BIGINT) END AS pr_id,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') IN ('PullRequestEvent', 'PullRequestReviewEvent')
),
events AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY file_hour NULLS LAST, value) = 1
),
known AS (
    SELECT * FROM events WHERE pr_id IS NOT NULL AND event_time IS NOT NULL
),
openings AS (
    SELECT pr_id, repo_id, event_time AS opened_time, event_time + INTERVAL 24 HOUR AS alert_time
    FROM known WHERE type = 'PullRequestEvent' AND action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY pr_id ORDER BY event_time, id NULLS LAST) = 1
)
SELECT pr_id, repo_id, opened_time, alert_time,
       (SELECT min(k.event_time) FROM known k WHERE k.pr_id = o.pr_id AND k.type = 'PullRequestReviewEvent') AS first_review_time
FROM openings o
WHERE alert_time <= (SELECT max(event_time) FROM known)
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.pr_id = o.pr_id AND k.event_time <= o.alert_time
                  AND (k.type = 'PullRequestReviewEvent' OR k.action IN ('closed', 'merged')))
