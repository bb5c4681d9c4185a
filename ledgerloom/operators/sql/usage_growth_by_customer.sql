-- Monthly usage per (customer, meter) with the previous calendar month's quantity and the change.
WITH monthly AS (
  SELECT customer_id, meter, strftime(occurred_at, '%Y-%m') AS month, CAST(sum(quantity) AS DECIMAL(30,6)) AS quantity
  FROM usage_events GROUP BY 1, 2, 3
)
SELECT m.customer_id, m.meter, m.month, m.quantity, p.quantity AS previous_quantity,
       CAST(m.quantity - p.quantity AS DECIMAL(31,6)) AS change
FROM monthly m
LEFT JOIN monthly p ON p.customer_id = m.customer_id AND p.meter = m.meter
  AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
