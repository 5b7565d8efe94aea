-- Pending change requests of dump items, keyed by the item's userId.
WITH items AS (
    SELECT unnest(CAST(json_extract(body, '$.Items') AS JSON[])) AS item FROM item_pages
),
p AS (SELECT item, json_extract(item, '$."pendingInformation".M') AS pm FROM items
      WHERE coalesce(json_type(item, '$."pendingInformation".M') = 'OBJECT', false))
SELECT json_extract_string(item, '$.userId.S') AS "userId",
       json_extract_string(item, '$."pendingInformation.ApproveStatus".S') AS "ApproveStatus",
       list_transform(CAST(json_extract(pm, '$.Apartments.L') AS JSON[]),
                      lambda x: {'block': json_extract_string(x, '$.M.block.S'), 'floor': json_extract_string(x, '$.M.floor.S'),
                            'role': json_extract_string(x, '$.M.role.S'), 'room': json_extract_string(x, '$.M.room.S')}) AS "Apartments",
       {'OS': json_extract_string(pm, '$.AppToken.M.OS.S'), 'Token': json_extract_string(pm, '$.AppToken.M.Token.S')} AS "AppToken",
       list_transform(CAST(json_extract(pm, '$.FaceID.L') AS JSON[]), lambda x: json_extract_string(x, '$.S')) AS "FaceID"
FROM p
