-- Who lived in which apartment: for each arrival, the first later version without the apartment ends the stay.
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
    SELECT "_id" AS id, CAST(1705276800000 AS BIGINT) AS seq, CAST(-1 AS BIGINT) AS o, to_json(Apartments) AS homes FROM resident_docs
    UNION ALL
    SELECT id, seq, o, json_extract(after, '$.Apartments') FROM unique_events
),
v AS (
    SELECT id, seq, homes, row_number() OVER (PARTITION BY id ORDER BY seq) AS no
    FROM (SELECT *, row_number() OVER (PARTITION BY id, seq ORDER BY o DESC) AS rn FROM versions) WHERE rn = 1
),
h AS (
    SELECT DISTINCT id, seq, no, json_extract_string(a, '$.block') AS block, json_extract_string(a, '$.floor') AS floor,
           json_extract_string(a, '$.room') AS room
    FROM (SELECT id, seq, no, unnest(CAST(homes AS JSON[])) AS a FROM v WHERE json_type(homes) = 'ARRAY')
    WHERE json_extract_string(a, '$.block') IS NOT NULL AND json_extract_string(a, '$.room') IS NOT NULL
),
g AS (
    SELECT *, no - row_number() OVER (PARTITION BY id, block, floor, room ORDER BY no) AS span FROM h
),
s AS (
    SELECT id, block, floor, room, min(seq) AS moved_in, max(no) AS last_no FROM g GROUP BY id, block, floor, room, span
)
SELECT s.id, block, floor, room, moved_in, v.seq AS moved_out
FROM s LEFT JOIN v ON v.id = s.id AND v.no = s.last_no + 1
