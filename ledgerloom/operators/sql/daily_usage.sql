-- Daily sums per (customer, meter, UTC day of occurrence).
SELECT customer_id, meter, CAST(date_trunc('day', occurred_at) AS DATE) AS day,
       CAST(sum(quantity) AS DECIMAL(30,6)) AS quantity, count(*) AS events
FROM usage_events
GROUP BY 1, 2, 3
