-- Cells with an event that arrived after the watermark 2026-07-01T00:00:00Z minus 30 seconds.
SELECT DISTINCT customer_id, meter, date_trunc('hour', occurred_at) AS hour
FROM usage_events
WHERE received_at > TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 30 SECOND
