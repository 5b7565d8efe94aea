-- Every change message with key and value as text.
SELECT decode("key") AS "key", decode("value") AS "value" FROM change_messages
