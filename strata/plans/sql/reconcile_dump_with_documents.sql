-- Account ids present in only one of the dump and the document collection.
WITH items AS (
    SELECT unnest(CAST(json_extract(body, '$.Items') AS JSON[])) AS item FROM item_pages
),
d AS (SELECT DISTINCT json_extract_string(item, '$.userId.S') AS "userId" FROM items
      WHERE json_extract_string(item, '$.userId.S') IS NOT NULL),
c AS (SELECT DISTINCT "userId" FROM resident_docs WHERE "userId" IS NOT NULL)
SELECT coalesce(d."userId", c."userId") AS "userId", d."userId" IS NOT NULL AS in_dump,
       c."userId" IS NOT NULL AS in_documents
FROM d FULL OUTER JOIN c ON d."userId" = c."userId"
WHERE d."userId" IS NULL OR c."userId" IS NULL
