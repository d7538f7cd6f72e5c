-- Repository-days at least three standard deviations from the previous seven days' mean.
-- Reads the raw lines table archive_lines(source_file, value).
WITH raw AS (
    SELECT source_file, value,
           strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 1)
                    || ' ' || regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 2),
                    '%Y-%m-%d %H') AS file_hour,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM archive_lines
),
s_push_rows AS (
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
s_push AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, branch, parent_sha, commit_sha
    FROM s_push_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_pr_rows AS (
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
s_pr AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, pr_number, pr_id, source_branch, commit_sha, target_branch, target_base_sha
    FROM s_pr_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_pr_review_rows AS (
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
s_pr_review AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, review_id, review_state, submitted_at, pr_id, commit_sha
    FROM s_pr_review_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_create_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.ref') AS ref_name,
           json_extract_string(j, '$.payload.ref_type') AS ref_type,
           json_extract_string(j, '$.payload.master_branch') AS base_branch,
           json_extract_string(j, '$.payload.pusher_type') AS pusher_type,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'CreateEvent'
),
s_create AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, ref_name, ref_type, base_branch, pusher_type
    FROM s_create_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_delete_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.ref') AS ref_name,
           json_extract_string(j, '$.payload.ref_type') AS ref_type,
           json_extract_string(j, '$.payload.pusher_type') AS pusher_type,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'DeleteEvent'
),
s_delete AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, ref_name, ref_type, pusher_type
    FROM s_delete_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_issues_rows AS (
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
s_issues AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, issue_id, issue_number, title, issue_created_at, issue_closed_at, issue_state, comments_count
    FROM s_issues_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_issue_comment_rows AS (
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
s_issue_comment AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, comment_id, comment_text, issue_id, issue_number, issue_state
    FROM s_issue_comment_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_watch_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.action') AS action,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'WatchEvent'
),
s_watch AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action
    FROM s_watch_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_member_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.action') AS action,
           CASE WHEN json_type(j, '$.payload.member.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.member.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.member.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.member.id') AS BIGINT) END AS member_id,
           json_extract_string(j, '$.payload.member.login') AS member_login,
           json_extract_string(j, '$.payload.member.type') AS member_type,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'MemberEvent'
),
s_member AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, member_id, member_login, member_type
    FROM s_member_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
s_release_rows AS (
    SELECT CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS user_id,
           json_extract_string(j, '$.actor.login') AS user_login,
           CASE WHEN json_type(j, '$.org.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.org.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.org.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.org.id') AS BIGINT) END AS org_id,
           json_extract_string(j, '$.org.login') AS org_name,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id,
           json_extract_string(j, '$.repo.name') AS repo_name,
           json_extract_string(j, '$.payload.action') AS action,
           CASE WHEN json_type(j, '$.payload.release.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.release.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.release.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.payload.release.id') AS BIGINT) END AS release_id,
           json_extract_string(j, '$.payload.release.tag_name') AS tag_name,
           json_extract_string(j, '$.payload.release.name') AS release_name,
           json_extract_string(j, '$.payload.release.target_commitish') AS target_branch,
           CASE WHEN json_type(j, '$.payload.release.published_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.payload.release.published_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.payload.release.published_at') AS TIMESTAMPTZ)) END AS published_at,
           TRY_CAST(json_extract_string(j, '$.payload.release.prerelease') AS BOOLEAN) AS is_prerelease,
           file_hour, value
    FROM raw
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'ReleaseEvent'
),
s_release AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, release_id, tag_name, release_name, target_branch, published_at, is_prerelease
    FROM s_release_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
act AS (
    SELECT 'push' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_push
    UNION ALL
    SELECT 'pr' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_pr
    UNION ALL
    SELECT 'pr_review' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_pr_review
    UNION ALL
    SELECT 'create' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_create
    UNION ALL
    SELECT 'delete' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_delete
    UNION ALL
    SELECT 'issues' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_issues
    UNION ALL
    SELECT 'issue_comment' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_issue_comment
    UNION ALL
    SELECT 'watch' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_watch
    UNION ALL
    SELECT 'member' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_member
    UNION ALL
    SELECT 'release' AS kind, id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name FROM s_release
),
daily AS (
    SELECT repo_id, CAST(event_time AS DATE) AS day, count(*) AS events
    FROM act WHERE repo_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
spine AS (
    SELECT repo_id, CAST(d AS DATE) AS day, first_day
    FROM (SELECT repo_id, min(day) AS first_day FROM daily GROUP BY 1) f,
         range(first_day, (SELECT max(day) FROM daily) + 1, INTERVAL 1 DAY) t(d)
),
dense AS (
    SELECT s.repo_id, s.day, s.first_day, coalesce(d.events, 0) AS events
    FROM spine s LEFT JOIN daily d USING (repo_id, day)
),
stats AS (
    SELECT repo_id, day, first_day, events,
           avg(events) OVER w AS trailing_mean, stddev_pop(events) OVER w AS trailing_std
    FROM dense
    WINDOW w AS (PARTITION BY repo_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT repo_id, day, events, trailing_mean, trailing_std, (events - trailing_mean) / trailing_std AS z
FROM stats
WHERE day >= first_day + 7 AND trailing_std <> 0 AND abs((events - trailing_mean) / trailing_std) >= 3
