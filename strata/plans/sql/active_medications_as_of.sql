-- Medication records active at 2024-06-30T00:00:00Z.
SELECT med_id, patient_id, code, description, timezone('UTC', start_ts) AS start_ts FROM medications
WHERE start_ts <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  AND (stop_ts IS NULL OR stop_ts > TIMESTAMPTZ '2024-06-30 00:00:00+00')
