-- Every distinct line about two contributors, as actor or as member.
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
    SELECT value AS record,
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
           CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
           CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_matches(json_extract_string(j, '$.created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}') THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.created_at') AS TIMESTAMPTZ)) END AS event_time,
           CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.actor.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.actor.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.actor.id') AS BIGINT) END AS actor,
           CASE WHEN json_type(j, '$.payload.member.id') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.payload.member.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.payload.member.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.payload.member.id') AS BIGINT) END AS member
    FROM raw
    WHERE j IS NOT NULL
)
SELECT u.user_id, record, count(*) AS copies, CASE WHEN any_value(actor) = u.user_id THEN 'actor' ELSE 'member' END AS role,
       any_value(id) AS id, any_value(type) AS type, any_value(event_time) AS event_time
FROM parsed JOIN (VALUES (60000001), (60000003)) u(user_id) ON actor = u.user_id OR member = u.user_id
GROUP BY u.user_id, record
