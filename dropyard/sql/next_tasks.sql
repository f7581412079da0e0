-- The oldest queued task of a stored order.
WITH j AS (
  SELECT t.task_id, t.order_id, o.order_key, o.order_number, o.customer_name, t.supplier_url, t.quantity, t.created_at
  FROM purchase_tasks t JOIN shop_orders o ON o.order_id = t.order_id
  WHERE t.state = 'queued'
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY created_at NULLS FIRST, task_id) AS INTEGER) AS position, * FROM j
)
SELECT * FROM r WHERE position <= 1
