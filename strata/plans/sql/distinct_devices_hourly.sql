-- In-time readings and distinct devices per UTC hour of reading time.
WITH m AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "key", "value", "partition" AS p,
           "offset" AS o, timezone('UTC', "timestamp") AS arrival
    FROM sensor_messages
),
j AS (
    SELECT m.*, decode("key") AS key_text, decode("value") AS value_text,
           coalesce(try(json_type(decode("value"))) = 'OBJECT', false) AS is_object
    FROM m
),
t AS (
    SELECT j.*,
           CASE WHEN is_object THEN json_extract_string(value_text, '$.time_stamp') END AS ts_text,
           CASE WHEN is_object AND json_type(value_text, '$.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(value_text, '$.temp') AS DOUBLE) END AS temp_raw,
           CASE WHEN is_object AND json_type(value_text, '$.humd') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(value_text, '$.humd') AS DOUBLE) END AS humd_raw
    FROM j
),
c AS (
    SELECT t.*,
           timezone('UTC', CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                     THEN try_strptime(ts_text || '+00:00', '%Y-%m-%d %H:%M:%S%z')
                WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
                     THEN try_strptime(replace(ts_text, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$')
                     THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S%z')
                WHEN regexp_matches(ts_text, '^[0-9]+$') AND length(ts_text) <= 12
                     THEN to_timestamp(CAST(ts_text AS BIGINT))
           END) AS reading_ts
    FROM t
),
classified AS (
    SELECT key_text AS device, reading_ts, arrival,
           CASE WHEN temp_raw BETWEEN -40 AND 85 THEN temp_raw END AS temp,
           CASE WHEN humd_raw BETWEEN 0 AND 100 THEN humd_raw END AS humd,
           p, o, "value", key_text, value_text,
           CASE WHEN "key" IS NULL THEN 'no_device' WHEN "value" IS NULL THEN 'no_value'
                WHEN NOT is_object THEN 'bad_json' WHEN reading_ts IS NULL THEN 'bad_time' END AS reason
    FROM c
),
clean AS (SELECT * FROM classified WHERE reason IS NULL),
dedup AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device, "value" ORDER BY o) AS rn FROM clean)
    WHERE rn = 1
),
in_time AS (SELECT * FROM dedup WHERE arrival <= reading_ts + INTERVAL 10 MINUTE)
SELECT date_trunc('hour', reading_ts) AS hour, count(*) AS readings,
       CAST(count(DISTINCT device) AS DOUBLE) AS approx_devices
FROM in_time GROUP BY ALL
