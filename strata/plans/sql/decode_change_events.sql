-- One typed change event per decodable change message.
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
parsed AS (
    SELECT id, op, seq, p, o, json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}') AS doc FROM events
)
SELECT id, op, seq, p AS "partition", o AS "offset", doc."userId" AS "userId", doc."Action" AS "Action", doc."Address" AS "Address", doc."Apartments" AS "Apartments", doc."ApprovedTime" AS "ApprovedTime", doc."Approver" AS "Approver", doc."ApproverEmail" AS "ApproverEmail", doc."ApproveStatus" AS "ApproveStatus", doc."AuthyID" AS "AuthyID", doc."Avatar" AS "Avatar", doc."badgeId" AS "badgeId", doc."Birthday" AS "Birthday", doc."Career" AS "Career", doc."CMND" AS "CMND", doc."CMNDNote" AS "CMNDNote", doc."CreatedTime" AS "CreatedTime", doc."District" AS "District", doc."Email" AS "Email", doc."FaceID" AS "FaceID", doc."FullName" AS "FullName", doc."isAddedUnified" AS "isAddedUnified", doc."isReceiveNotification" AS "isReceiveNotification", doc."isStaff" AS "isStaff", doc."IssueDate" AS "IssueDate", doc."IssuePlace" AS "IssuePlace", doc."Nationality" AS "Nationality", doc."Note" AS "Note", doc."Password" AS "Password", doc."Phone" AS "Phone", doc."Province" AS "Province", doc."reason" AS "reason", doc."RegistrationType" AS "RegistrationType", doc."ResidenceStatus" AS "ResidenceStatus", doc."Sex" AS "Sex", doc."SubAccount" AS "SubAccount", doc."Username" AS "Username", doc."Ward" AS "Ward"
FROM parsed
