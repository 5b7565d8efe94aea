-- Silver rows of a full load of the collection.
WITH raw AS (SELECT "_id" AS id, "userId", "Action", "Address", "Apartments", "ApprovedTime", "Approver", "ApproverEmail", "ApproveStatus", "AuthyID", "Avatar", "badgeId", "Birthday", "Career", "CMND", "CMNDNote", "CreatedTime", "District", "Email", "FaceID", "FullName", "isAddedUnified", "isReceiveNotification", "isStaff", "IssueDate", "IssuePlace", "Nationality", "Note", "Password", "Phone", "Province", "reason", "RegistrationType", "ResidenceStatus", "Sex", "SubAccount", "Username", "Ward" FROM resident_docs),
bronze AS (
    SELECT id, "userId", "Action", "Address", "Apartments", "ApprovedTime", "Approver", "ApproverEmail", "ApproveStatus", "AuthyID", "Avatar", "badgeId", CASE WHEN regexp_matches(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$') THEN try(make_date(CAST(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 1) AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 2), ''), '1') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 3), ''), '1') AS INTEGER))) END AS "Birthday", "Career", "CMND", "CMNDNote", "CreatedTime", "District", "Email", "FaceID", "FullName", "isAddedUnified", "isReceiveNotification", "isStaff", "IssueDate", "IssuePlace", "Nationality", "Note", "Password", "Phone", "Province", "reason", "RegistrationType", "ResidenceStatus", "Sex", "SubAccount", "Username", "Ward",
           CAST(1705276800000 AS BIGINT) AS "timestamp", 'insert' AS "transaction"
    FROM raw
)
SELECT id, "userId", "Action", "Address", "Apartments", "ApprovedTime", "Approver", "ApproverEmail", "ApproveStatus", "AuthyID", "Avatar", "badgeId", "Birthday", "Career", "CMND", "CMNDNote", "CreatedTime", "District", "Email", "FaceID", "FullName", "isAddedUnified", "isReceiveNotification", "isStaff", "IssueDate", "IssuePlace", "Nationality", "Note", "Password", "Phone", "Province", "reason", "RegistrationType", "ResidenceStatus", CASE lower("Sex") WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'other' THEN 'Other' END AS "Sex", "SubAccount", "Username", "Ward", "timestamp", "transaction",
       CAST(2024 - year("Birthday") AS INTEGER) AS "Age", CASE WHEN (2024 - year("Birthday")) < 18 THEN 'Under 18 years old' WHEN (2024 - year("Birthday")) <= 35 THEN '18 to 35 years old' WHEN (2024 - year("Birthday")) <= 55 THEN '36 to 55 years old' WHEN (2024 - year("Birthday")) > 55 THEN 'Over 55 years old' END AS age_range
FROM bronze
