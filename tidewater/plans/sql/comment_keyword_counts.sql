-- Issue comments mentioning 'crash' case-insensitively, per repository.
-- Reads the raw lines table archive_lines(source_file, value).
WITH raw AS (
    SELECT source_file, value,
           strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 1)
                    || ' ' || regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 2),
                    '%Y-%m-%d %H') AS file_hour,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM archive_lines
),
c_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.action') AS action,
           CASE WHEN json_type(j, '$.payload.comment.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.comment.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.comment.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.comment.id') AS BIGINT) END AS comment_id,
           json_extract_string(j, '$.payload.comment.body') AS comment_text,
           CASE WHEN json_type(j, '$.payload.issue.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.issue.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.issue.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.issue.id') AS BIGINT) END AS issue_id,
           CASE WHEN json_type(j, '$.payload.issue.number') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.issue.number') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.issue.number'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.issue.number') AS INTEGER) END AS issue_number,
           json_extract_string(j, '$.payload.issue.state') AS issue_state,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'IssueCommentEvent'
),
c AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, comment_id, comment_text, issue_id, issue_number, issue_state
    FROM c_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
)
SELECT repo_id, count(*) AS matching_comments, count(DISTINCT issue_id) AS matching_issues
FROM c
WHERE comment_text IS NOT NULL AND contains(lower(comment_text), lower('crash'))
GROUP BY repo_id
