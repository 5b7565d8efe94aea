-- Dump resident statuses with their Vietnamese labels.
WITH items AS (
    SELECT unnest(CAST(json_extract(body, '$.Items') AS JSON[])) AS item FROM item_pages
)
SELECT json_extract_string(item, '$.userId.S') AS "userId",
       json_extract_string(item, '$.ResidentStatus.S') AS "ResidentStatus",
       CASE lower(json_extract_string(item, '$.ResidentStatus.S'))
            WHEN 'rejected' THEN 'Đã từ chối' WHEN 'deactivated' THEN 'Đã hủy'
            WHEN 'active' THEN 'Hoạt động' WHEN 'expired' THEN 'Hết hạn'
            WHEN 'inactive' THEN 'Vô hiệu hóa' END AS status_vi
FROM items
