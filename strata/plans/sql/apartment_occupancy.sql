-- Live residents and owners per apartment after the change log.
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
    SELECT "_id" AS id, CAST(1705276800000 AS BIGINT) AS seq, CAST(-1 AS BIGINT) AS o, 'insert' AS op,
           {'userId': userId} AS dummy, "userId", "Action", "Address", "Apartments", "ApprovedTime", "Approver", "ApproverEmail", "ApproveStatus", "AuthyID", "Avatar", "badgeId", "Birthday", "Career", "CMND", "CMNDNote", "CreatedTime", "District", "Email", "FaceID", "FullName", "isAddedUnified", "isReceiveNotification", "isStaff", "IssueDate", "IssuePlace", "Nationality", "Note", "Password", "Phone", "Province", "reason", "RegistrationType", "ResidenceStatus", "Sex", "SubAccount", "Username", "Ward"
    FROM resident_docs
    UNION ALL
    SELECT id, seq, o, op, NULL, json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."userId" AS "userId", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Action" AS "Action", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Address" AS "Address", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Apartments" AS "Apartments", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."ApprovedTime" AS "ApprovedTime", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Approver" AS "Approver", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."ApproverEmail" AS "ApproverEmail", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."ApproveStatus" AS "ApproveStatus", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."AuthyID" AS "AuthyID", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Avatar" AS "Avatar", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."badgeId" AS "badgeId", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Birthday" AS "Birthday", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Career" AS "Career", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."CMND" AS "CMND", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."CMNDNote" AS "CMNDNote", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."CreatedTime" AS "CreatedTime", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."District" AS "District", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Email" AS "Email", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."FaceID" AS "FaceID", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."FullName" AS "FullName", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."isAddedUnified" AS "isAddedUnified", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."isReceiveNotification" AS "isReceiveNotification", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."isStaff" AS "isStaff", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."IssueDate" AS "IssueDate", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."IssuePlace" AS "IssuePlace", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Nationality" AS "Nationality", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Note" AS "Note", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Password" AS "Password", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Phone" AS "Phone", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Province" AS "Province", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."reason" AS "reason", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."RegistrationType" AS "RegistrationType", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."ResidenceStatus" AS "ResidenceStatus", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Sex" AS "Sex", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."SubAccount" AS "SubAccount", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Username" AS "Username", json_transform(after, '{"userId": "VARCHAR", "Action": "VARCHAR", "Address": "VARCHAR", "Apartments": [{"block": "VARCHAR", "role": "VARCHAR", "floor": "VARCHAR", "room": "VARCHAR"}], "ApprovedTime": "VARCHAR", "Approver": "VARCHAR", "ApproverEmail": "VARCHAR", "ApproveStatus": "VARCHAR", "AuthyID": "VARCHAR", "Avatar": "VARCHAR", "badgeId": "VARCHAR", "Birthday": "VARCHAR", "Career": "VARCHAR", "CMND": "VARCHAR", "CMNDNote": "VARCHAR", "CreatedTime": "VARCHAR", "District": "VARCHAR", "Email": "VARCHAR", "FaceID": ["VARCHAR"], "FullName": "VARCHAR", "isAddedUnified": "BOOLEAN", "isReceiveNotification": "BOOLEAN", "isStaff": "BOOLEAN", "IssueDate": "VARCHAR", "IssuePlace": "VARCHAR", "Nationality": "VARCHAR", "Note": "VARCHAR", "Password": "VARCHAR", "Phone": "VARCHAR", "Province": "VARCHAR", "reason": "VARCHAR", "RegistrationType": "VARCHAR", "ResidenceStatus": "VARCHAR", "Sex": "VARCHAR", "SubAccount": "BOOLEAN", "Username": "VARCHAR", "Ward": "VARCHAR"}')."Ward" AS "Ward"
    FROM events
),
winners AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, o DESC) AS rn
                   FROM versions) WHERE rn = 1 AND op <> 'delete'
),
bronze AS (
    SELECT id, "userId", "Action", "Address", "Apartments", "ApprovedTime", "Approver", "ApproverEmail", "ApproveStatus", "AuthyID", "Avatar", "badgeId", CASE WHEN regexp_matches(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$') THEN try(make_date(CAST(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 1) AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 2), ''), '1') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 3), ''), '1') AS INTEGER))) END AS "Birthday", "Career", "CMND", "CMNDNote", "CreatedTime", "District", "Email", "FaceID", "FullName", "isAddedUnified", "isReceiveNotification", "isStaff", "IssueDate", "IssuePlace", "Nationality", "Note", "Password", "Phone", "Province", "reason", "RegistrationType", "ResidenceStatus", "Sex", "SubAccount", "Username", "Ward",
           seq AS "timestamp", op AS "transaction"
    FROM winners
),
entries AS (
    SELECT id, unnest("Apartments") AS a FROM bronze
),
per_id AS (
    SELECT a.block AS block, a.floor AS floor, a.room AS room, id,
           bool_or(coalesce(lower(trim(a.role, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'owner', false)) AS is_owner
    FROM entries WHERE a.block IS NOT NULL AND a.room IS NOT NULL
    GROUP BY ALL
)
SELECT block, floor, room, count(*) AS residents, count(*) FILTER (WHERE is_owner) AS owners
FROM per_id GROUP BY block, floor, room
