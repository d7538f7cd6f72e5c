-- Per archive file: lines, broken lines, events without id or time, unknown types, distinct ids.
-- Reads the raw lines table archive_lines(source_file, value).
WITH raw AS (
    SELECT source_file, value,
           strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 1)
                    || ' ' || regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json\.gz$', 2),
                    '%Y-%m-%d %H') AS file_hour,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM archive_lines
),
bronze AS (
    SELECT source_file, value, file_hour, j,
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS ts_created,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS actor_id,
           CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.repo.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.repo.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(j, '$.repo.id') AS BIGINT) END AS repo_id
    FROM raw
)
SELECT source_file,
       count(*) AS lines,
       count(*) FILTER (WHERE j IS NULL) AS bad_lines,
       count(*) FILTER (WHERE j IS NOT NULL AND id IS NULL) AS null_id_lines,
       count(*) FILTER (WHERE j IS NOT NULL AND ts_created IS NULL) AS null_time_lines,
       count(*) FILTER (WHERE j IS NOT NULL AND (type IS NULL OR type NOT IN ('PushEvent', 'PullRequestEvent', 'PullRequestReviewEvent', 'CreateEvent', 'DeleteEvent', 'IssuesEvent', 'IssueCommentEvent', 'WatchEvent', 'MemberEvent', 'ReleaseEvent'))) AS unknown_type_lines,
       count(DISTINCT id) AS distinct_ids
FROM bronze
GROUP BY source_file
