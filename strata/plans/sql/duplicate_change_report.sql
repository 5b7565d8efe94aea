-- Messages delivered more than once: equal key and value bytes, null values equal.
SELECT decode("key") AS key_text, decode("value") AS value_text, count(*) AS copies,
       count(DISTINCT "offset") AS offsets
FROM change_messages GROUP BY "key", "value" HAVING count(*) >= 2
