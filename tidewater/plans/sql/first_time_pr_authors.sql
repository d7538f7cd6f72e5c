-- New pull-request authors per repository and ISO week.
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
opened AS (
    SELECT * FROM pr WHERE action = 'opened' AND repo_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
),
firsts AS (
    SELECT repo_id, CAST(date_trunc('week', min(event_time)) AS DATE) AS week_start
    FROM opened GROUP BY repo_id, user_id
)
SELECT f.repo_id, f.week_start, f.new_authors, o.opened_prs
FROM (SELECT repo_id, week_start, count(*) AS new_authors FROM firsts GROUP BY ALL) f
JOIN (SELECT repo_id, CAST(date_trunc('week', event_time) AS DATE) AS week_start, count(*) AS opened_prs
      FROM opened GROUP BY ALL) o USING (repo_id, week_start)
