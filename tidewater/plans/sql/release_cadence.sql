-- Per repository: releases, prereleases and the mean gap between releases.
-- Reads the raw lines table archive_lines(source_file, value).
WITH raw AS (
    SELECT source_file, value,
           strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 1)
                    || ' ' || regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 2),
                    '%Y-%m-%d %H') AS file_hour,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM archive_lines
),
r_rows AS (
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
r AS (
    SELECT id, event_time, user_id, user_login, org_id, org_name, repo_id, repo_name, action, release_id, tag_name, release_name, target_branch, published_at, is_prerelease
    FROM r_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_hour NULLS LAST, value) = 1
),
rel AS (
    SELECT repo_id, release_id, min(published_at) AS published_at,
           arg_max_null(is_prerelease, (event_time, id)) AS pre
    FROM r
    WHERE action = 'published' AND repo_id IS NOT NULL AND release_id IS NOT NULL AND published_at IS NOT NULL
    GROUP BY ALL
)
SELECT repo_id, count(*) AS releases, count(*) FILTER (WHERE pre) AS prereleases,
       min(published_at) AS first_published, max(published_at) AS last_published,
       CASE WHEN count(*) > 1 THEN (epoch(date_trunc('second', max(published_at))) - epoch(date_trunc('second', min(published_at)))) / 86400.0 / (count(*) - 1) END AS mean_gap_days
FROM rel GROUP BY repo_id
