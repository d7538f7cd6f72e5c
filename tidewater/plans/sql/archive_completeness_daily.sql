-- Per UTC day: attempted slots, landed, empty and missing files, failed attempts.
-- Reads fetch_ledger and landed_files.
WITH ledger AS (
    SELECT DISTINCT run_id, timezone('UTC', slot) AS slot, file_name, status, bytes, error,
           timezone('UTC', attempted_at) AS attempted_at
    FROM fetch_ledger
),
slots AS (
    SELECT slot, min(file_name) AS file_name FROM ledger GROUP BY slot
),
listed AS (
    SELECT regexp_extract(path, '([^/]+/[^/]+)$', 1) AS rel, max(length) AS length FROM landed_files GROUP BY 1
),
joined AS (
    SELECT s.slot, l.rel, l.length
    FROM slots s LEFT JOIN listed l ON strftime(s.slot, '%Y-%m-%d') || '/' || s.file_name = l.rel
),
failed AS (
    SELECT CAST(slot AS DATE) AS day, count(*) AS failed_attempts
    FROM ledger WHERE status IS NULL OR status <> 200 GROUP BY 1
)
SELECT d.day, d.attempted_slots, d.landed, d.empty, d.missing, coalesce(f.failed_attempts, 0) AS failed_attempts
FROM (
    SELECT CAST(slot AS DATE) AS day, count(*) AS attempted_slots,
           count(*) FILTER (WHERE length > 0) AS landed,
           count(*) FILTER (WHERE length = 0) AS empty,
           count(*) FILTER (WHERE rel IS NULL) AS missing
    FROM joined GROUP BY 1
) d LEFT JOIN failed f USING (day)
