-- Raw rows under the snapshot label 20240115T000000Z.
WITH raw AS (SELECT "_id" AS id, "userId", "Action", "Address", "Apartments", "ApprovedTime", "Approver", "ApproverEmail", "ApproveStatus", "AuthyID", "Avatar", "badgeId", "Birthday", "Career", "CMND", "CMNDNote", "CreatedTime", "District", "Email", "FaceID", "FullName", "isAddedUnified", "isReceiveNotification", "isStaff", "IssueDate", "IssuePlace", "Nationality", "Note", "Password", "Phone", "Province", "reason", "RegistrationType", "ResidenceStatus", "Sex", "SubAccount", "Username", "Ward" FROM resident_docs)
SELECT *, '20240115T000000Z' AS snapshot_id FROM raw
