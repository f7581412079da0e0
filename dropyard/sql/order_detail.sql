-- Lines of stored orders with the lowest-id task pointing at each line.
WITH t AS (
  SELECT * FROM purchase_tasks QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY task_id) = 1
)
SELECT l.order_id, l.line_id, l.line_key, l.title, l.sku, l.quantity, l.price,
       t.task_id, t.state AS task_state, t.supplier_url, t.supplier_order_id, t.error_message, t.last_action,
       t.quantity AS task_quantity
FROM order_lines l
JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON o.order_id = l.order_id
LEFT JOIN t ON t.line_id = l.line_id
