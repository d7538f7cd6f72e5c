-- The next two hourly slots from the stored cursor, with file names and URLs.
-- Reads download_cursor.
WITH slots AS (
    SELECT strptime(current_date || ' ' || current_hour, '%Y-%m-%d %H') + to_hours(h) AS slot
    FROM download_cursor, range(2) t(h)
)
SELECT slot, strftime(slot, '%Y-%m-%d') || '-' || hour(slot) || '.json.gz' AS file_name,
       'https://archive.example.org/' || strftime(slot, '%Y-%m-%d') || '-' || hour(slot) || '.json.gz' AS url
FROM slots
