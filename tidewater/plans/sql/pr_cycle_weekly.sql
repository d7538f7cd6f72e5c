-- Weekly pull-request throughput and latency per organisation.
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
timeline AS (
    SELECT pr_id, org_name, action, event_time FROM pr WHERE org_name IS NOT NULL
    UNION ALL
    SELECT pr_id, org_name, 'review', event_time FROM pr_review WHERE org_name IS NOT NULL
),
firsts AS (
    SELECT pr_id,
           min(event_time) FILTER (WHERE action = 'opened') AS opened_time,
           min(event_time) FILTER (WHERE action = 'review') AS first_review_time,
           min(event_time) FILTER (WHERE action = 'merged') AS merged_time,
           arg_min_null(org_name, (event_time, org_name)) FILTER (WHERE action = 'merged' AND event_time IS NOT NULL) AS org_name
    FROM timeline
    GROUP BY pr_id
),
milestones AS (
    SELECT pr_id, org_name, opened_time, first_review_time, merged_time,
           epoch(date_trunc('second', merged_time))::BIGINT - epoch(date_trunc('second', opened_time))::BIGINT AS cycle_time_seconds,
           epoch(date_trunc('second', first_review_time))::BIGINT - epoch(date_trunc('second', opened_time))::BIGINT AS open_to_review_time_seconds,
           epoch(date_trunc('second', merged_time))::BIGINT - epoch(date_trunc('second', first_review_time))::BIGINT AS review_to_close_time_seconds,
           CAST(year(merged_time) AS INTEGER) AS year,
           CAST(weekofyear(merged_time) AS INTEGER) AS week
    FROM firsts
    WHERE opened_time IS NOT NULL AND first_review_time IS NOT NULL AND merged_time IS NOT NULL
)
SELECT org_name, year, week,
       count(*) AS pr_closed,
       CAST(trunc(avg(cycle_time_seconds)) AS INTEGER) AS avg_cycle,
       CAST(trunc(avg(open_to_review_time_seconds)) AS INTEGER) AS avg_open_to_review,
       CAST(trunc(avg(review_to_close_time_seconds)) AS INTEGER) AS avg_review_to_close,
       CAST(round(count(*) / nullif(avg(cycle_time_seconds), 0) * log10(count(*)), 3) AS DECIMAL(18, 3)) AS growth_score
FROM milestones
GROUP BY ALL
