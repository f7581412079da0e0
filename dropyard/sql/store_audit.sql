-- Faults of the stored tables: one row per finding and row.
SELECT 'repeated_key' AS finding, 'shop_orders' AS table_name, order_id AS row_id FROM shop_orders QUALIFY count(*) OVER (PARTITION BY order_key) > 1
UNION
SELECT 'repeated_key' AS finding, 'order_lines' AS table_name, line_id AS row_id FROM order_lines QUALIFY count(*) OVER (PARTITION BY order_id, line_key) > 1
UNION
SELECT 'repeated_key' AS finding, 'purchase_tasks' AS table_name, task_id AS row_id FROM purchase_tasks QUALIFY count(*) OVER (PARTITION BY task_key) > 1
UNION
SELECT 'repeated_key' AS finding, 'products' AS table_name, product_id AS row_id FROM products QUALIFY count(*) OVER (PARTITION BY sku) > 1
UNION
SELECT 'repeated_key' AS finding, 'notifications' AS table_name, notification_id AS row_id FROM notifications QUALIFY count(*) OVER (PARTITION BY event_key) > 1
UNION
SELECT 'missing_parent', 'order_lines', line_id FROM order_lines ANTI JOIN shop_orders USING (order_id)
UNION
SELECT 'missing_parent', 'purchase_tasks', task_id FROM purchase_tasks ANTI JOIN shop_orders USING (order_id)
UNION
SELECT 'missing_parent', 'purchase_tasks', task_id FROM purchase_tasks ANTI JOIN order_lines USING (line_id)
UNION
SELECT 'missing_parent', 'hidden_entries', order_id FROM hidden_entries ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL
UNION
SELECT 'missing_parent', 'hidden_entries', task_id FROM hidden_entries ANTI JOIN purchase_tasks USING (task_id) WHERE task_id IS NOT NULL
UNION
SELECT 'no_task', 'order_lines', line_id FROM order_lines ANTI JOIN purchase_tasks USING (line_id)
UNION
SELECT 'wrong_quantity', 'purchase_tasks', t.task_id FROM purchase_tasks t JOIN order_lines l USING (line_id) WHERE t.quantity <> coalesce(l.quantity, 1)
