-- Which tags each top-level attribute of the dump carries, and in how many items.
WITH items AS (
    SELECT unnest(CAST(json_extract(body, '$.Items') AS JSON[])) AS item FROM item_pages
),
attrs AS (SELECT unnest(json_keys(item)) AS attribute, item FROM items),
tags AS (
    SELECT attribute, unnest(json_keys(json_extract(item, '$."' || attribute || '"'))) AS tag FROM attrs
)
SELECT attribute, tag, count(*) AS items FROM tags GROUP BY ALL
