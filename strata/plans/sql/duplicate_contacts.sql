-- Phone normal forms held by two or more documents.
WITH p AS (
    SELECT "_id" AS id, regexp_replace(regexp_replace("Phone", '[^0-9]', '', 'g'), '^84', '0') AS phone
    FROM resident_docs WHERE "Phone" IS NOT NULL
)
SELECT phone, count(*) AS documents, list_sort(list(id)) AS ids
FROM p WHERE length(phone) >= 9 GROUP BY phone HAVING count(*) >= 2
