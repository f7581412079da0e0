-- The ten highest task ids among tasks whose line and order are stored.
WITH j AS (
  SELECT t.task_id, t.state, l.sku, l.title, o.order_number
  FROM purchase_tasks t
  JOIN order_lines l ON l.line_id = t.line_id
  JOIN shop_orders o ON o.order_id = t.order_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY task_id DESC) AS INTEGER) AS rank, * FROM j
)
SELECT * FROM r WHERE rank <= 10
