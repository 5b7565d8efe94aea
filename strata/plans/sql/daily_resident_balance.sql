-- Live, arrived and departed residents per day: each id's state at the end of every day, compared with the day before.
WITH m AS (
    SELECT decode("key") AS k, decode("value") AS v, topic, "partition" AS p, "offset" AS o,
           "timestamp" AS arrival
    FROM change_messages
),
e AS (
    SELECT topic, p, o, arrival, v,
           try(json_extract_string(k, '$.payload.id')) AS id_text,
           try(json_type(v, '$.payload')) AS payload_type,
           try(json_type(v, '$.payload.ts_ms')) AS ts_type,
           try(json_extract(v, '$.payload.ts_ms')) AS ts_json,
           try(json_type(v, '$.payload.after')) AS after_type,
           try(json_extract_string(v, '$.payload.after')) AS after_text,
           try(json_type(v, '$.payload.updateDescription')) AS ud_type,
           try(json_extract(v, '$.payload.updateDescription')) AS ud_json
    FROM m
    WHERE v IS NOT NULL
),
events AS (
    SELECT try(json_extract_string(id_text, '$."$oid"')) AS id,
           CASE WHEN after_type IS NULL OR after_type = 'NULL' THEN 'delete'
                WHEN ud_type IS NOT NULL AND ud_type <> 'NULL' THEN 'update'
                ELSE 'insert' END AS op,
           CAST(ts_json AS BIGINT) AS seq, topic, p, o, arrival,
           CASE WHEN after_type IS NULL OR after_type = 'NULL' THEN NULL ELSE after_text END AS after,
           ud_json
    FROM e
    WHERE payload_type = 'OBJECT' AND ts_type IN ('UBIGINT', 'BIGINT')
      AND try(json_type(id_text, '$."$oid"')) = 'VARCHAR'
),
unique_events AS (
    SELECT DISTINCT ON (topic, p, o) * FROM events
),
versions AS (
    SELECT "_id" AS id, CAST(1705276800000 AS BIGINT) AS seq, CAST(-1 AS BIGINT) AS o, true AS live FROM resident_docs
    UNION ALL
    SELECT id, seq, o, op <> 'delete' FROM unique_events
),
valid AS (
    SELECT id, live, seq, lead(seq, 1, 9999999999999) OVER (PARTITION BY id ORDER BY seq, o) AS next_seq FROM versions
),
days AS (
    SELECT CAST(d AS DATE) AS day, epoch_ms(CAST(d AS TIMESTAMP)) + 86400000 AS midnight
    FROM range(TIMESTAMP '2024-01-15', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) t(d)
),
ends AS (
    SELECT day, id FROM days JOIN valid ON seq < midnight AND next_seq >= midnight WHERE live
)
SELECT d.day,
       (SELECT count(*) FROM ends e WHERE e.day = d.day) AS live,
       (SELECT count(*) FROM ends e WHERE e.day = d.day AND (d.day - 1, e.id) NOT IN (SELECT (day, id) FROM ends)) AS arrived,
       (SELECT count(*) FROM ends e WHERE e.day = d.day - 1 AND (d.day, e.id) NOT IN (SELECT (day, id) FROM ends)) AS departed
FROM days d WHERE d.day > DATE '2024-01-15'
