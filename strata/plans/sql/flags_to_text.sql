-- Boolean flags as 'true' / 'false' text; null renders as 'false'.
SELECT "_id" AS id,
       CASE WHEN "isStaff" THEN 'true' ELSE 'false' END AS "isStaff_text",
       CASE WHEN "SubAccount" THEN 'true' ELSE 'false' END AS "SubAccount_text",
       CASE WHEN "isAddedUnified" THEN 'true' ELSE 'false' END AS "isAddedUnified_text",
       CASE WHEN "isReceiveNotification" THEN 'true' ELSE 'false' END AS "isReceiveNotification_text"
FROM resident_docs
