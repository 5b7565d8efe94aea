-- Changes decoded from the value alone; the id comes from after._id.$oid.
WITH m AS (
    SELECT decode("value") AS v, "partition" AS p, "offset" AS o FROM change_messages WHERE "value" IS NOT NULL
),
e AS (
    SELECT p, o, try(json_extract_string(v, '$.payload.after')) AS after,
           try(json_type(v, '$.payload.after')) AS after_type,
           try(json_type(v, '$.payload.updateDescription')) AS ud_type,
           try(json_type(v, '$.payload.ts_ms')) AS ts_type,
           try(json_extract(v, '$.payload.ts_ms')) AS ts_json
    FROM m WHERE try(json_type(v, '$.payload')) = 'OBJECT'
),
q AS (
    SELECT p, o, after, CAST(ts_json AS BIGINT) AS seq,
           CASE WHEN ud_type IS NOT NULL AND ud_type <> 'NULL' THEN 'update' ELSE 'insert' END AS transaction
    FROM e WHERE ts_type IN ('UBIGINT', 'BIGINT') AND after_type IS NOT NULL AND after_type <> 'NULL'
      AND try(json_type(after, '$._id."$oid"')) = 'VARCHAR'
),
parsed AS (
    SELECT json_extract_string(after, '$._id."$oid"') AS id, json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}') AS doc,
           seq, transaction, p, o FROM q
)
SELECT id, doc."userId" AS "userId", doc."Action" AS "Action", doc."Address" AS "Address", doc."Apartments" AS "Apartments", doc."ApprovedTime" AS "ApprovedTime", doc."Approver" AS "Approver", doc."ApproverEmail" AS "ApproverEmail", doc."ApproveStatus" AS "ApproveStatus", doc."AuthyID" AS "AuthyID", doc."Avatar" AS "Avatar", doc."badgeId" AS "badgeId", doc."Birthday" AS "Birthday", doc."Career" AS "Career", doc."CMND" AS "CMND", doc."CMNDNote" AS "CMNDNote", doc."CreatedTime" AS "CreatedTime", doc."District" AS "District", doc."Email" AS "Email", doc."FaceID" AS "FaceID", doc."FullName" AS "FullName", doc."isAddedUnified" AS "isAddedUnified", doc."isReceiveNotification" AS "isReceiveNotification", doc."isStaff" AS "isStaff", doc."IssueDate" AS "IssueDate", doc."IssuePlace" AS "IssuePlace", doc."Nationality" AS "Nationality", doc."Note" AS "Note", doc."Password" AS "Password", doc."Phone" AS "Phone", doc."Province" AS "Province", doc."reason" AS "reason", doc."RegistrationType" AS "RegistrationType", doc."ResidenceStatus" AS "ResidenceStatus", doc."Sex" AS "Sex", doc."SubAccount" AS "SubAccount", doc."Username" AS "Username", doc."Ward" AS "Ward", seq AS "timestamp", transaction, p AS "partition", o AS "offset" FROM parsed
