-- The next download cursor: the hour after the greatest ledger slot, else the stored cursor.
-- Reads fetch_ledger and download_cursor.
WITH nxt AS (
    SELECT coalesce((SELECT timezone('UTC', max(slot)) + INTERVAL 1 HOUR FROM fetch_ledger),
                    (SELECT strptime(current_date || ' ' || current_hour, '%Y-%m-%d %H') FROM download_cursor)) AS t
)
SELECT strftime(t, '%Y-%m-%d') AS current_date, CAST(hour(t) AS INTEGER) AS current_hour FROM nxt
