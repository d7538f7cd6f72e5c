-- Every hour of the span, with the size of its file if the archive has one; the days of 2024 had landed before.
-- Reads the raw lines table archive_lines(source_file, value).
WITH files AS (
    SELECT source_file, sum(strlen(value) + 1)::BIGINT AS content_bytes FROM archive_lines GROUP BY source_file
),
hours AS (
    SELECT slot, strftime(slot, '%Y-%m-%d') AS day, day || '-' || hour(slot) || '.json.gz' AS file_name
    FROM (SELECT unnest(generate_series(TIMESTAMP '2024-12-16 00:00', TIMESTAMP '2025-01-19 23:00', INTERVAL 1 HOUR)) AS slot)
)
SELECT slot, file_name,
       CASE WHEN content_bytes IS NULL THEN 'missing' WHEN slot < TIMESTAMP '2025-01-01' THEN 'present' ELSE 'fetched' END AS outcome,
       content_bytes
FROM hours LEFT JOIN files ON source_file = day || '/' || file_name
