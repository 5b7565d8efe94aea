-- One typed bronze row per item of every dump page.
WITH items AS (
    SELECT unnest(CAST(json_extract(body, '$.Items') AS JSON[])) AS item FROM item_pages
),
flat AS (
    SELECT json_extract_string(item, '$."userId".S') AS "userId",
           json_extract_string(item, '$."FullName".S') AS "FullName",
           json_extract_string(item, '$."Phone".S') AS "Phone",
           json_extract_string(item, '$."Email".S') AS "Email",
           json_extract_string(item, '$."Sex".S') AS "Sex",
           json_extract_string(item, '$."Birthday".S') AS "Birthday",
           json_extract_string(item, '$."Address".S') AS "Address",
           json_extract_string(item, '$."Career".S') AS "Career",
           json_extract_string(item, '$."CMND".S') AS "CMND",
           json_extract_string(item, '$."Nationality".S') AS "Nationality",
           json_extract_string(item, '$."Province".S') AS "Province",
           json_extract_string(item, '$."District".S') AS "District",
           json_extract_string(item, '$."Ward".S') AS "Ward",
           json_extract_string(item, '$."Username".S') AS "Username",
           json_extract_string(item, '$."ApproveStatus".S') AS "ApproveStatus",
           json_extract_string(item, '$."RegistrationType".S') AS "RegistrationType",
           json_extract_string(item, '$."Note".S') AS "Note",
           json_extract_string(item, '$."Avatar".S') AS "Avatar",
           json_extract_string(item, '$."badgeId".S') AS "badgeId",
           json_extract_string(item, '$."ResidentStatus".S') AS "ResidentStatus",
           coalesce(json_extract_string(item, '$."CreatedTime".S'), json_extract_string(item, '$."CreatedTime".N')) AS "CreatedTime",
           coalesce(json_extract_string(item, '$."ApprovedTime".S'), json_extract_string(item, '$."ApprovedTime".N')) AS "ApprovedTime",
           coalesce(json_extract_string(item, '$."AuthyID".S'), json_extract_string(item, '$."AuthyID".N')) AS "AuthyID",
           coalesce(json_extract_string(item, '$."Floor".S'), json_extract_string(item, '$."Floor".N')) AS "Floor",
           try_cast(json_extract_string(item, '$."FaceIdCount".N') AS BIGINT) AS "FaceIdCount",
           coalesce(CAST(json_extract(item, '$."SubAccount".BOOL') AS BOOLEAN), CASE WHEN lower(json_extract_string(item, '$."SubAccount".S')) IN ('true', 'có', 'co', 'yes') THEN true WHEN lower(json_extract_string(item, '$."SubAccount".S')) IN ('false', 'không', 'khong', 'no') THEN false END) AS "SubAccount",
           nullif(json_extract_string(item, '$."expiredDate".S'), '') AS "expiredDate",
           coalesce(json_extract_string(item, '$."effectiveDate".S'), json_extract_string(item, '$."effectiveDate".N')) AS "effectiveDate",
           {'OS': coalesce(json_extract_string(item, '$."AppToken".M."OS".S'), json_extract_string(item, '$."AppToken".M."OS".N')), 'Token': coalesce(json_extract_string(item, '$."AppToken".M."Token".S'), json_extract_string(item, '$."AppToken".M."Token".N'))} AS "AppToken",
           {'ExpirationTime': coalesce(json_extract_string(item, '$."OTP".M."ExpirationTime".S'), json_extract_string(item, '$."OTP".M."ExpirationTime".N')), 'Token': coalesce(json_extract_string(item, '$."OTP".M."Token".S'), json_extract_string(item, '$."OTP".M."Token".N'))} AS "OTP",
           list_transform(CAST(json_extract(item, '$."FaceID".L') AS JSON[]), lambda x: json_extract_string(x, '$.S')) AS "FaceID",
           list_transform(CAST(json_extract(item, '$."syncFailure".L') AS JSON[]), lambda x: json_extract_string(x, '$.S')) AS "syncFailure",
           list_transform(CAST(json_extract(item, '$."Apartments".L') AS JSON[]), lambda x: {'block': json_extract_string(x, '$.M."block".S'), 'floor': json_extract_string(x, '$.M."floor".S'), 'role': json_extract_string(x, '$.M."role".S'), 'room': json_extract_string(x, '$.M."room".S')}) AS "Apartments",
           list_transform(CAST(json_extract(item, '$."blockPermissions".L') AS JSON[]), lambda x: {'block': json_extract_string(x, '$.M."block".S'), 'id': json_extract_string(x, '$.M."id".S')}) AS "blockPermissions",
           list_transform(CAST(json_extract(item, '$."areaPolicy".L') AS JSON[]), lambda x: {'areaDescription': json_extract_string(x, '$.M."areaDescription".S'), 'areaID': json_extract_string(x, '$.M."areaID".S'), 'areaImage': json_extract_string(x, '$.M."areaImage".S'), 'id': json_extract_string(x, '$.M."id".S')}) AS "areaPolicy",
           CAST(json_extract(item, '$."isResident".BOOL') AS BOOLEAN) AS "isResident",
           json_extract_string(item, '$."roomInfo".S') AS "roomInfo"
    FROM items
)
SELECT * FROM flat
