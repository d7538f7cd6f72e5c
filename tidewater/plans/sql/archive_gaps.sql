-- Slots attempted but never fetched with status 200, with their attempt summary.
-- Reads fetch_ledger.
WITH ledger AS (
    SELECT DISTINCT run_id, timezone('UTC', slot) AS slot, file_name, status, bytes, error,
           timezone('UTC', attempted_at) AS attempted_at
    FROM fetch_ledger
)
SELECT slot, min(file_name) AS file_name, count(*) AS attempts, max(attempted_at) AS last_attempted_at,
       arg_max_null(status, (attempted_at, run_id)) AS last_status,
       arg_max_null(error, (attempted_at, run_id)) AS last_error
FROM ledger
GROUP BY slot
HAVING count(*) FILTER (WHERE status = 200) = 0
