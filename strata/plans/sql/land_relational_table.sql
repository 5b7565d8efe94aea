-- The medications table, unchanged (timestamps as UTC).
SELECT * REPLACE (timezone('UTC', start_ts) AS start_ts, timezone('UTC', stop_ts) AS stop_ts) FROM medications
