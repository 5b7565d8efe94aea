-- Documents whose Birthday text is present but unreadable by the bronze rule.
SELECT "_id" AS id, "Birthday" FROM resident_docs
WHERE "Birthday" IS NOT NULL AND trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '' AND (CASE WHEN regexp_matches(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$') THEN try(make_date(CAST(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 1) AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 2), ''), '1') AS INTEGER), CAST(coalesce(nullif(regexp_extract(trim("Birthday", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$', 3), ''), '1') AS INTEGER))) END) IS NULL
