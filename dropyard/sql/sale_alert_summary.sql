-- The newest 100 new-order alerts: count, unread, and profit over the first line's cost.
WITH a AS (
  SELECT * FROM notifications WHERE event_type = 'order_placed'
  ORDER BY created_at DESC, notification_id DESC LIMIT 100
), pm AS (
  SELECT sku_norm, buy_price
  FROM (SELECT upper(regexp_replace(coalesce(p.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, p.product_id, p.buy_price FROM products p)
  WHERE sku_norm <> ''
  QUALIFY row_number() OVER (PARTITION BY sku_norm ORDER BY product_id DESC) = 1
), fl AS (
  SELECT l.order_id, upper(regexp_replace(coalesce(l.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, l.quantity FROM order_lines l
  QUALIFY row_number() OVER (PARTITION BY l.order_id ORDER BY l.line_id) = 1
), c AS (
  SELECT a.notification_id, a.read_at,
         coalesce(CASE WHEN o.current_total_price <> 0 THEN o.current_total_price END, o.total_price, 0) AS base,
         o.order_id IS NOT NULL AS stored,
         pm.buy_price * coalesce(fl.quantity, 1) AS cost
  FROM a LEFT JOIN shop_orders o ON o.order_id = a.order_id
  LEFT JOIN fl ON fl.order_id = a.order_id
  LEFT JOIN pm ON pm.sku_norm = fl.sku_norm
)
SELECT count(*) AS alerts, count(*) FILTER (WHERE read_at IS NULL) AS unread,
       CAST(coalesce(sum(CASE WHEN stored AND cost IS NOT NULL THEN base - cost END), 0) AS DECIMAL(38,2)) AS profit
FROM c
