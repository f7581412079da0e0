-- Open tasks of cancelled or fulfilled orders, and purchased tasks of cancelled ones.
WITH pm AS (
  SELECT upper(regexp_replace(coalesce(sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, arg_max_null(buy_price, product_id) AS buy_price
  FROM products GROUP BY 1 HAVING sku_norm <> ''
), t AS (
  SELECT t.*, lower(regexp_replace(t.state, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s, CASE WHEN o.cancelled_at IS NOT NULL THEN 'cancelled' ELSE 'fulfilled' END AS reason
  FROM purchase_tasks t JOIN shop_orders o USING (order_id)
  WHERE o.cancelled_at IS NOT NULL OR upper(o.fulfillment_status) IN ('FULFILLED', 'SUCCESS')
), a AS (
  SELECT *, CASE WHEN s IN ('queued', 'needs_mapping', 'verification_required', 'retry', 'retry_scheduled')
                   OR starts_with(s, 'processing') THEN 'stop'
                 WHEN s = 'purchased' AND reason = 'cancelled' THEN 'return' END AS action
  FROM t
)
SELECT a.task_id, a.order_id, a.action, a.reason, a.supplier_order_id, CAST(a.quantity * pm.buy_price AS DECIMAL(38,2)) AS cost
FROM a LEFT JOIN order_lines l USING (line_id) LEFT JOIN pm ON pm.sku_norm = upper(regexp_replace(coalesce(l.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'))
WHERE a.action IS NOT NULL
