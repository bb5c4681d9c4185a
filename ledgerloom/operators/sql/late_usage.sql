-- Per closed period: earlier months' events received after the previous cutoff, by usage month.
WITH cal AS (
  SELECT period, closed_at AS cutoff, lag(closed_at) OVER (ORDER BY period) AS prev_cutoff FROM billing_periods
)
SELECT e.customer_id, e.meter, c.period, strftime(e.occurred_at, '%Y-%m') AS usage_period,
       CAST(sum(e.quantity) AS DECIMAL(30,6)) AS late_qty
FROM usage_events e
JOIN cal c ON strftime(e.occurred_at, '%Y-%m') < c.period AND e.received_at <= c.cutoff
  AND (c.prev_cutoff IS NULL OR e.received_at > c.prev_cutoff)
GROUP BY 1, 2, 3, 4
