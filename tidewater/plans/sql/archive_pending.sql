-- Hours from the stored cursor to the last ledger slot whose file has not landed.
-- Reads download_cursor, fetch_ledger and landed_files.
WITH bounds AS (
    SELECT (SELECT strptime(current_date || ' ' || current_hour, '%Y-%m-%d %H') FROM download_cursor) AS s,
           (SELECT timezone('UTC', max(slot)) FROM fetch_ledger) AS e
),
slots AS (
    SELECT generate_series AS slot FROM bounds, generate_series(s, e, INTERVAL 1 HOUR)
),
named AS (
    SELECT slot, strftime(slot, '%Y-%m-%d') || '-' || hour(slot) || '.json.gz' AS file_name FROM slots
)
SELECT slot, file_name FROM named
WHERE strftime(slot, '%Y-%m-%d') || '/' || file_name NOT IN (
    SELECT regexp_extract(path, '([^/]+/[^/]+)$', 1) FROM landed_files)
