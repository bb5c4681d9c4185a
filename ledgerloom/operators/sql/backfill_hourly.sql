-- Cells with an event occurring in March 2026, each summed over all its events.
WITH cells AS (
  SELECT DISTINCT customer_id, meter, date_trunc('hour', occurred_at) AS hour
  FROM usage_events
  WHERE occurred_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND occurred_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT e.customer_id, e.meter, date_trunc('hour', e.occurred_at) AS hour,
       CAST(sum(e.quantity) AS DECIMAL(30,6)) AS quantity, count(*) AS events
FROM usage_events e
JOIN cells c ON c.customer_id = e.customer_id AND c.meter = e.meter AND c.hour = date_trunc('hour', e.occurred_at)
GROUP BY 1, 2, 3
