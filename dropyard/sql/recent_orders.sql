-- The twelve newest orders by creation time with their task totals.
WITH r AS (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_id DESC) AS INTEGER) AS rank,
         order_id, order_number, customer_name, created_at, total_price, fulfillment_status
  FROM shop_orders
)
SELECT r.rank, r.order_id, r.order_number, r.customer_name, r.created_at, r.total_price, r.fulfillment_status,
       count(t.task_id) AS total_tasks,
       count(*) FILTER (WHERE t.state = 'purchased') AS purchased_tasks,
       count(*) FILTER (WHERE t.state = 'failed') AS failed_tasks,
       count(*) FILTER (WHERE t.state = 'needs_mapping') AS unmapped_tasks,
       count(*) FILTER (WHERE t.state = 'verification_required') AS verification_tasks
FROM r LEFT JOIN purchase_tasks t ON t.order_id = r.order_id
WHERE r.rank <= 12
GROUP BY ALL
