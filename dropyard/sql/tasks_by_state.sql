-- Queued tasks of stored orders with line context, most recently updated first.
WITH j AS (
  SELECT t.task_id, o.order_number, o.customer_name, l.title AS product_name, l.sku, t.state, t.updated_at
  FROM purchase_tasks t
  JOIN shop_orders o ON o.order_id = t.order_id
  LEFT JOIN order_lines l ON l.line_id = t.line_id
  WHERE t.state = 'queued'
)
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, task_id DESC) AS BIGINT) AS position, *
FROM j
