-- Hourly cells: exact sum and count per (customer, meter, UTC hour of occurrence).
SELECT customer_id, meter, date_trunc('hour', occurred_at) AS hour,
       CAST(sum(quantity) AS DECIMAL(30,6)) AS quantity, count(*) AS events
FROM usage_events
GROUP BY 1, 2, 3
