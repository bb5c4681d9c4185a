-- Daily usage of March 2026 per (day, customer, meter).
SELECT date_trunc('day', occurred_at) AS bucket, customer_id, meter, CAST(sum(quantity) AS DECIMAL(30,6)) AS quantity
FROM usage_events
WHERE occurred_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2, 3
ORDER BY 1, 3, 2
