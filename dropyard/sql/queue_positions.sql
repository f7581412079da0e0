-- Waiting orders numbered by their earliest waiting task.
WITH w AS (
  SELECT t.task_id, t.order_id, o.order_number, o.customer_name, l.title, l.sku, t.quantity, t.created_at
  FROM purchase_tasks t
  JOIN shop_orders o ON o.order_id = t.order_id
  LEFT JOIN order_lines l ON l.line_id = t.line_id
  WHERE t.state = 'queued'
    AND t.order_id NOT IN (SELECT order_id FROM hidden_entries WHERE category = 'queue' AND order_id IS NOT NULL)
), f AS (
  SELECT order_id, min((created_at, task_id)) AS first FROM w GROUP BY order_id
)
SELECT order_id, CAST(row_number() OVER (ORDER BY first) AS BIGINT) AS position,
       row_number() OVER (ORDER BY first) = 1 AS is_next
FROM f
