-- The rows with a valid time and a valid source.
SELECT * FROM timed_rows WHERE valid_source
