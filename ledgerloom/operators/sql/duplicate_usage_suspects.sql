-- Groups of stored events with equal (customer, meter, quantity, occurred_at) under several ids.
SELECT customer_id, meter, quantity, occurred_at, count(*) AS events,
       arg_min(event_id, (received_at, event_id)) AS first_event_id
FROM usage_events
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
