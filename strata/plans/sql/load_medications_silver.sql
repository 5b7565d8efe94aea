-- Records without contradictions, each with the usual description of its drug code.
WITH d AS (
    SELECT code, trim(description, ' ') AS description, count(*) AS n FROM medications GROUP BY ALL
),
u AS (
    SELECT code, description FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY n DESC, encode(description)) AS rn FROM d) WHERE rn = 1
)
SELECT med_id, start_ts, stop_ts, patient_id, payer_id, encounter_id, m.code, u.description, base_cost,
       payer_coverage, dispenses, total_cost, reason_code, reason_description
FROM medications m JOIN u ON m.code = u.code
WHERE (stop_ts IS NULL OR stop_ts >= start_ts) AND total_cost >= 0
