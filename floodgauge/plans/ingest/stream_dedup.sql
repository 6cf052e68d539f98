SELECT DISTINCT event_time, payload, ts
FROM traffic_messages JOIN messages USING (message_id) WHERE ts IS NOT NULL AND payload IS NOT NULL
