-- Raw totals per (customer, meter) against the sum of hourly cells, plus a grand-total row.
WITH raw AS (
  SELECT customer_id, meter, CAST(sum(quantity) AS DECIMAL(38,6)) AS raw FROM usage_events GROUP BY 1, 2
), hourly AS (
  SELECT customer_id, meter, date_trunc('hour', occurred_at) AS hour, sum(quantity) AS quantity
  FROM usage_events GROUP BY 1, 2, 3
), rolled AS (
  SELECT customer_id, meter, CAST(sum(quantity) AS DECIMAL(38,6)) AS rolled_up FROM hourly GROUP BY 1, 2
), pairs AS (
  SELECT coalesce(r.customer_id, h.customer_id) AS customer_id, coalesce(r.meter, h.meter) AS meter, r.raw, h.rolled_up
  FROM raw r FULL OUTER JOIN rolled h ON r.customer_id = h.customer_id AND r.meter = h.meter
)
SELECT customer_id, meter, raw, rolled_up, coalesce(raw IS NOT NULL AND rolled_up IS NOT NULL AND raw = rolled_up, false) AS matches
FROM pairs
UNION ALL
SELECT NULL, NULL, CAST(sum(raw) AS DECIMAL(38,6)), CAST(sum(rolled_up) AS DECIMAL(38,6)),
       coalesce(sum(raw) = sum(rolled_up), false)
FROM pairs
