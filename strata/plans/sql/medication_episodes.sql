-- Overlapping records of one patient and drug as continuous episodes, found from the running greatest stop.
WITH r AS (
    SELECT patient_id, code, start_ts, dispenses, coalesce(stop_ts, TIMESTAMP '9999-12-31') AS stop
    FROM medications WHERE stop_ts IS NULL OR stop_ts >= start_ts
),
b AS (
    SELECT *, max(stop) OVER (PARTITION BY patient_id, code ORDER BY start_ts, stop
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM r
),
n AS (
    SELECT *, sum(CASE WHEN reached IS NULL OR reached < start_ts THEN 1 ELSE 0 END)
              OVER (PARTITION BY patient_id, code ORDER BY start_ts, stop ROWS UNBOUNDED PRECEDING) AS episode FROM b
)
SELECT patient_id, code, min(start_ts) AS episode_start,
       nullif(max(stop), TIMESTAMP '9999-12-31') AS episode_end,
       count(*) AS records, CAST(sum(dispenses) AS BIGINT) AS dispenses
FROM n GROUP BY patient_id, code, episode
