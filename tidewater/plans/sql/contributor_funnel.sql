-- From star to discussion to pull request to merge: people who got that far, per repository.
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
    WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') IN ('WatchEvent', 'IssuesEvent', 'IssueCommentEvent', 'PullRequestEvent')
),
events AS (
    SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY file_hour NULLS LAST, value) = 1
),
known AS (
    SELECT * FROM events WHERE user_id IS NOT NULL AND repo_id IS NOT NULL AND event_time IS NOT NULL
),
stars AS (
    SELECT user_id, repo_id, min(event_time) AS star FROM known WHERE type = 'WatchEvent' GROUP BY ALL
),
talks AS (
    SELECT s.user_id, s.repo_id, s.star,
           (SELECT min(k.event_time) FROM known k
            WHERE k.user_id = s.user_id AND k.repo_id = s.repo_id AND k.event_time >= s.star
              AND (k.type = 'IssuesEvent' AND k.action = 'opened' OR k.type = 'IssueCommentEvent' AND k.action = 'created')) AS talk
    FROM stars s
),
proposals AS (
    SELECT k.user_id, k.repo_id, k.event_time AS proposal,
           EXISTS (SELECT 1 FROM known m WHERE m.type = 'PullRequestEvent' AND m.action = 'merged'
                   AND m.pr_id = k.pr_id AND m.event_time >= k.event_time) AS merged
    FROM known k JOIN talks t ON t.user_id = k.user_id AND t.repo_id = k.repo_id AND k.event_time >= t.talk
    WHERE k.type = 'PullRequestEvent' AND k.action = 'opened'
),
people AS (
    SELECT t.repo_id, t.user_id, any_value(t.star) AS star, any_value(t.talk) AS talk, min(p.proposal) AS proposal, bool_or(p.merged) AS merged
    FROM talks t LEFT JOIN proposals p USING (user_id, repo_id)
    GROUP BY t.repo_id, t.user_id
)
SELECT repo_id, count(*) AS starred, count(talk) AS talked, count(proposal) AS proposed, count(*) FILTER (WHERE merged) AS merged,
       avg((epoch_us(proposal) - epoch_us(star)) / 3.6e9) AS mean_hours_to_proposal
FROM people
GROUP BY repo_id
