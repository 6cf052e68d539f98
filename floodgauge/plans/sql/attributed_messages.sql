-- The messages with a valid time and a valid source.
SELECT * FROM messages WHERE ts IS NOT NULL AND valid_source
