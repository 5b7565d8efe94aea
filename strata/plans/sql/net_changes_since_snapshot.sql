-- What the change log did to each snapshot id, or the ids it inserted.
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
    SELECT "_id" AS id, CAST(1705276800000 AS BIGINT) AS seq, CAST(-1 AS BIGINT) AS o, 'insert' AS op
    FROM resident_docs
    UNION ALL
    SELECT id, seq, o, op FROM events
),
winners AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, o DESC) AS rn
                   FROM versions) WHERE rn = 1
),
flagged AS (
    SELECT *, id IN (SELECT "_id" FROM resident_docs) AS in_snap, op <> 'delete' AS live FROM winners
)
SELECT id,
       CASE WHEN live AND NOT in_snap THEN 'inserted'
            WHEN NOT live AND in_snap THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       seq AS final_seq
FROM flagged
WHERE (live AND NOT in_snap) OR (NOT live AND in_snap) OR (live AND in_snap AND o >= 0)
