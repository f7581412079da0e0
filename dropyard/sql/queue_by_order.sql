-- The waiting queue grouped by order.
WITH w AS (
  SELECT t.task_id, t.order_id, o.order_number, o.customer_name, l.title, l.sku, t.quantity, t.created_at
  FROM purchase_tasks t
  JOIN shop_orders o ON o.order_id = t.order_id
  LEFT JOIN order_lines l ON l.line_id = t.line_id
  WHERE t.state = 'queued'
    AND t.order_id NOT IN (SELECT order_id FROM hidden_entries WHERE category = 'queue' AND order_id IS NOT NULL)
)
SELECT order_id, any_value(order_number) AS order_number, any_value(customer_name) AS customer_name,
       CAST(count(*) AS INTEGER) AS task_count,
       arg_min(created_at, (created_at, task_id)) AS first_created_at,
       arg_min(task_id, (created_at, task_id)) AS first_task_id,
       list(task_id ORDER BY created_at NULLS FIRST, task_id) AS task_ids
FROM w GROUP BY order_id
