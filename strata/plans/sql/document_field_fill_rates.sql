-- Fill profile of every top-level column of resident_docs.
SELECT '_id' AS field, count(*) AS total, count("_id") AS non_null, CAST(count(*) FILTER (WHERE trim("_id", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'userId' AS field, count(*) AS total, count("userId") AS non_null, CAST(count(*) FILTER (WHERE trim("userId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Action' AS field, count(*) AS total, count("Action") AS non_null, CAST(count(*) FILTER (WHERE trim("Action", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Address' AS field, count(*) AS total, count("Address") AS non_null, CAST(count(*) FILTER (WHERE trim("Address", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Apartments' AS field, count(*) AS total, count("Apartments") AS non_null, CAST(count(*) FILTER (WHERE len("Apartments") = 0) AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'ApprovedTime' AS field, count(*) AS total, count("ApprovedTime") AS non_null, CAST(count(*) FILTER (WHERE trim("ApprovedTime", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Approver' AS field, count(*) AS total, count("Approver") AS non_null, CAST(count(*) FILTER (WHERE trim("Approver", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'ApproverEmail' AS field, count(*) AS total, count("ApproverEmail") AS non_null, CAST(count(*) FILTER (WHERE trim("ApproverEmail", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'ApproveStatus' AS field, count(*) AS total, count("ApproveStatus") AS non_null, CAST(count(*) FILTER (WHERE trim("ApproveStatus", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'AuthyID' AS field, count(*) AS total, count("AuthyID") AS non_null, CAST(count(*) FILTER (WHERE trim("AuthyID", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Avatar' AS field, count(*) AS total, count("Avatar") AS non_null, CAST(count(*) FILTER (WHERE trim("Avatar", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'badgeId' AS field, count(*) AS total, count("badgeId") AS non_null, CAST(count(*) FILTER (WHERE trim("badgeId", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Birthday' AS field, count(*) AS total, count("Birthday") AS non_null, CAST(count(*) FILTER (WHERE trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Career' AS field, count(*) AS total, count("Career") AS non_null, CAST(count(*) FILTER (WHERE trim("Career", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'CMND' AS field, count(*) AS total, count("CMND") AS non_null, CAST(count(*) FILTER (WHERE trim("CMND", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'CMNDNote' AS field, count(*) AS total, count("CMNDNote") AS non_null, CAST(count(*) FILTER (WHERE trim("CMNDNote", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'CreatedTime' AS field, count(*) AS total, count("CreatedTime") AS non_null, CAST(count(*) FILTER (WHERE trim("CreatedTime", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'District' AS field, count(*) AS total, count("District") AS non_null, CAST(count(*) FILTER (WHERE trim("District", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Email' AS field, count(*) AS total, count("Email") AS non_null, CAST(count(*) FILTER (WHERE trim("Email", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'FaceID' AS field, count(*) AS total, count("FaceID") AS non_null, CAST(count(*) FILTER (WHERE len("FaceID") = 0) AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'FullName' AS field, count(*) AS total, count("FullName") AS non_null, CAST(count(*) FILTER (WHERE trim("FullName", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'isAddedUnified' AS field, count(*) AS total, count("isAddedUnified") AS non_null, CAST(0 AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'isReceiveNotification' AS field, count(*) AS total, count("isReceiveNotification") AS non_null, CAST(0 AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'isStaff' AS field, count(*) AS total, count("isStaff") AS non_null, CAST(0 AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'IssueDate' AS field, count(*) AS total, count("IssueDate") AS non_null, CAST(count(*) FILTER (WHERE trim("IssueDate", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'IssuePlace' AS field, count(*) AS total, count("IssuePlace") AS non_null, CAST(count(*) FILTER (WHERE trim("IssuePlace", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Nationality' AS field, count(*) AS total, count("Nationality") AS non_null, CAST(count(*) FILTER (WHERE trim("Nationality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Note' AS field, count(*) AS total, count("Note") AS non_null, CAST(count(*) FILTER (WHERE trim("Note", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Password' AS field, count(*) AS total, count("Password") AS non_null, CAST(count(*) FILTER (WHERE trim("Password", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Phone' AS field, count(*) AS total, count("Phone") AS non_null, CAST(count(*) FILTER (WHERE trim("Phone", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Province' AS field, count(*) AS total, count("Province") AS non_null, CAST(count(*) FILTER (WHERE trim("Province", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'reason' AS field, count(*) AS total, count("reason") AS non_null, CAST(count(*) FILTER (WHERE trim("reason", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'RegistrationType' AS field, count(*) AS total, count("RegistrationType") AS non_null, CAST(count(*) FILTER (WHERE trim("RegistrationType", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'ResidenceStatus' AS field, count(*) AS total, count("ResidenceStatus") AS non_null, CAST(count(*) FILTER (WHERE trim("ResidenceStatus", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Sex' AS field, count(*) AS total, count("Sex") AS non_null, CAST(count(*) FILTER (WHERE trim("Sex", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'SubAccount' AS field, count(*) AS total, count("SubAccount") AS non_null, CAST(0 AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Username' AS field, count(*) AS total, count("Username") AS non_null, CAST(count(*) FILTER (WHERE trim("Username", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'Ward' AS field, count(*) AS total, count("Ward") AS non_null, CAST(count(*) FILTER (WHERE trim("Ward", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'ResidenceRole' AS field, count(*) AS total, count("ResidenceRole") AS non_null, CAST(count(*) FILTER (WHERE trim("ResidenceRole", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'BlockNumber' AS field, count(*) AS total, count("BlockNumber") AS non_null, CAST(count(*) FILTER (WHERE trim("BlockNumber", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'AppToken' AS field, count(*) AS total, count("AppToken") AS non_null, CAST(0 AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'OTP' AS field, count(*) AS total, count("OTP") AS non_null, CAST(0 AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'areaPolicy' AS field, count(*) AS total, count("areaPolicy") AS non_null, CAST(count(*) FILTER (WHERE len("areaPolicy") = 0) AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'isResident' AS field, count(*) AS total, count("isResident") AS non_null, CAST(0 AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'SyncStatus' AS field, count(*) AS total, count("SyncStatus") AS non_null, CAST(0 AS BIGINT) AS empty FROM resident_docs
UNION ALL
SELECT 'deletedTime' AS field, count(*) AS total, count("deletedTime") AS non_null, CAST(count(*) FILTER (WHERE trim("deletedTime", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AS BIGINT) AS empty FROM resident_docs
