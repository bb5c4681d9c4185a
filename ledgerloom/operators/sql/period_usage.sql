-- Per closed period: events of that month received at or before its cutoff.
SELECT e.customer_id, e.meter, p.period, CAST(sum(e.quantity) AS DECIMAL(30,6)) AS quantity
FROM usage_events e
JOIN billing_periods p ON strftime(e.occurred_at, '%Y-%m') = p.period AND e.received_at <= p.closed_at
GROUP BY 1, 2, 3
