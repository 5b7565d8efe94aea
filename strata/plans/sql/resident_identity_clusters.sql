-- Documents linked through a shared userId, phone normal form or e-mail, transitively.
WITH RECURSIVE attrs AS (
    SELECT "_id" AS id, 'u:' || "userId" AS a FROM resident_docs WHERE "userId" IS NOT NULL
    UNION
    SELECT "_id", 'p:' || regexp_replace(regexp_replace("Phone", '[^0-9]', '', 'g'), '^84', '0')
    FROM resident_docs
    WHERE length(regexp_replace(regexp_replace("Phone", '[^0-9]', '', 'g'), '^84', '0')) >= 9
    UNION
    SELECT "_id", 'e:' || lower(trim("Email", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) FROM resident_docs
    WHERE "Email" IS NOT NULL AND lower(trim("Email", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) <> ''
),
links AS (
    SELECT DISTINCT x.id AS src, y.id AS dst FROM attrs x JOIN attrs y ON x.a = y.a
),
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
comp AS (SELECT src AS id, min(dst) AS cluster_id FROM reach GROUP BY src),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM comp GROUP BY cluster_id)
SELECT id, cluster_id, cluster_size FROM comp JOIN sizes USING (cluster_id) WHERE cluster_size >= 2
