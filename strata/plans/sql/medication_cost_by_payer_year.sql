-- Records, patients, cost and coverage per payer and UTC start year.
SELECT payer_id, CAST(year(start_ts AT TIME ZONE 'UTC') AS INTEGER) AS "year", count(*) AS records,
       count(DISTINCT patient_id) AS patients, sum(total_cost) AS total_cost,
       sum(payer_coverage) AS payer_coverage
FROM medications GROUP BY ALL
