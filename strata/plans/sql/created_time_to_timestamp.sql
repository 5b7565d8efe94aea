-- CreatedTime text (epoch ms, epoch s or ISO UTC) as a timestamp.
SELECT "_id" AS id, "CreatedTime",
       CASE WHEN regexp_matches("CreatedTime", '^[0-9]+$') THEN
                CASE WHEN length("CreatedTime") >= 13 THEN
                         CASE WHEN length("CreatedTime") <= 15 THEN make_timestamp(CAST("CreatedTime" AS BIGINT) * 1000) END
                     WHEN length("CreatedTime") <= 12 THEN make_timestamp(CAST("CreatedTime" AS BIGINT) * 1000000) END
            WHEN regexp_matches("CreatedTime", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z$') THEN
                CAST(try_strptime(replace("CreatedTime", 'Z', '+00:00'),
                                  ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS TIMESTAMP)
       END AS created_at
FROM resident_docs
