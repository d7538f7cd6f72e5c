-- Per attempted slot: first try, after retries or never.
-- Reads fetch_ledger.
WITH ledger AS (
    SELECT DISTINCT run_id, timezone('UTC', slot) AS slot, file_name, status, bytes, error,
           timezone('UTC', attempted_at) AS attempted_at
    FROM fetch_ledger
),
per AS (
    SELECT slot, min(file_name) AS file_name, count(*) AS attempts, min(attempted_at) AS first_at,
           min(attempted_at) FILTER (WHERE status = 200) AS first_success_at,
           count(DISTINCT run_id) AS runs
    FROM ledger GROUP BY slot
)
SELECT slot, file_name, attempts,
       CASE WHEN first_success_at IS NULL THEN 'never'
            WHEN first_success_at <= first_at THEN 'first_try' ELSE 'after_retry' END AS outcome,
       first_success_at, runs
FROM per
