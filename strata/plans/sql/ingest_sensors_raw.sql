-- Every sensor message with key and value as text.
SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM sensor_messages
