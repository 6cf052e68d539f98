-- The rows with a valid time.
SELECT * FROM log_rows WHERE ts IS NOT NULL
