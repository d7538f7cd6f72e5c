-- Per day, the ten highest-scoring contributors, ties at the cut kept.
-- Reads the raw lines table archive_lines(source_file, value).
WITH raw AS (
    SELECT source_file, value,
           strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 1)
                    || ' ' || regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 2),
                    '%Y-%m-%d %H') AS file_hour,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM archive_lines
),
pr_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.action') AS action,
           CASE WHEN json_type(j, '$.payload.number') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.number') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.number'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.number') AS INTEGER) END AS pr_number,
           CASE WHEN json_type(j, '$.payload.pull_request.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.pull_request.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.pull_request.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.pull_request.id') AS BIGINT) END AS pr_id,
           json_extract_string(j, '$.payload.pull_request.head.ref') AS source_branch,
           json_extract_string(j, '$.payload.pull_request.head.sha') AS commit_sha,
           json_extract_string(j, '$.payload.pull_request.base.ref') AS target_branch,
           json_extract_string(j, '$.payload.pull_request.base.sha') AS target_base_sha,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'PullRequestEvent'
),
pr AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, pr_number, pr_id, source_branch, commit_sha, target_branch, target_base_sha
    FROM pr_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
pr_review_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.action') AS action,
           CASE WHEN json_type(j, '$.payload.review.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.review.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.review.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.review.id') AS BIGINT) END AS review_id,
           json_extract_string(j, '$.payload.review.state') AS review_state,
           CASE WHEN json_type(j, '$.payload.review.submitted_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.payload.review.submitted_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.payload.review.submitted_at') AS TIMESTAMPTZ)) END AS submitted_at,
           CASE WHEN json_type(j, '$.payload.pull_request.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.pull_request.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.pull_request.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.pull_request.id') AS BIGINT) END AS pr_id,
           json_extract_string(j, '$.payload.review.commit_id') AS commit_sha,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'PullRequestReviewEvent'
),
pr_review AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, review_id, review_state, submitted_at, pr_id, commit_sha
    FROM pr_review_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
issues_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.action') AS action,
           CASE WHEN json_type(j, '$.payload.issue.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.issue.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.issue.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.issue.id') AS BIGINT) END AS issue_id,
           CASE WHEN json_type(j, '$.payload.issue.number') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.issue.number') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.issue.number'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.issue.number') AS INTEGER) END AS issue_number,
           json_extract_string(j, '$.payload.issue.title') AS title,
           CASE WHEN json_type(j, '$.payload.issue.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.payload.issue.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.payload.issue.created_at') AS TIMESTAMPTZ)) END AS issue_created_at,
           CASE WHEN json_type(j, '$.payload.issue.closed_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.payload.issue.closed_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.payload.issue.closed_at') AS TIMESTAMPTZ)) END AS issue_closed_at,
           json_extract_string(j, '$.payload.issue.state') AS issue_state,
           CASE WHEN json_type(j, '$.payload.issue.comments') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.issue.comments') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.issue.comments'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.issue.comments') AS INTEGER) END AS comments_count,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'IssuesEvent'
),
issues AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, issue_id, issue_number, title, issue_created_at, issue_closed_at, issue_state, comments_count
    FROM issues_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
push_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.ref') AS branch,
           json_extract_string(j, '$.payload.before') AS parent_sha,
           json_extract_string(j, '$.payload.head') AS commit_sha,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'PushEvent'
),
push AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, branch, parent_sha, commit_sha
    FROM push_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
rated AS (
    SELECT 'pr' AS kind, user_id, user_login, event_time FROM pr
    UNION ALL SELECT 'review', user_id, user_login, event_time FROM pr_review
    UNION ALL SELECT 'issue', user_id, user_login, event_time FROM issues
    UNION ALL SELECT 'push', user_id, user_login, event_time FROM push
),
scored AS (
    SELECT strftime(event_time, '%Y-%m-%d') AS day, user_id, user_login,
           count(*) FILTER (WHERE kind = 'pr') AS pr_count,
           count(*) FILTER (WHERE kind = 'review') AS review_count,
           count(*) FILTER (WHERE kind = 'issue') AS issue_count,
           count(*) FILTER (WHERE kind = 'push') AS push_count
    FROM rated
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT day, user_id, user_login,
           5 * pr_count + 3 * review_count + 2 * issue_count + push_count AS activity_score,
           pr_count + review_count + issue_count + push_count AS total_events
    FROM scored
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY activity_score DESC) AS INTEGER) AS rank
    FROM ranked
) WHERE rank <= 10
