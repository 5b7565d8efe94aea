-- Every sensor message parsed: numbers as double (else null), time_stamp text.
WITH m AS (
    SELECT decode("value") AS v, "partition" AS p, "offset" AS o,
           coalesce(try(json_type(decode("value"))) = 'OBJECT', false) AS is_object
    FROM sensor_messages
)
SELECT CASE WHEN is_object AND json_type(v, '$.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(v, '$.temp') AS DOUBLE) END AS temp,
       CASE WHEN is_object AND json_type(v, '$.humd') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(v, '$.humd') AS DOUBLE) END AS humd,
       CASE WHEN is_object THEN json_extract_string(v, '$.time_stamp') END AS time_stamp,
       p AS "partition", o AS "offset"
FROM m
