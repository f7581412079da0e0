-- The order with the highest id, with its first-four-lines cost and profit.
WITH pm AS (
  SELECT sku_norm, product_id, buy_price
  FROM (SELECT upper(regexp_replace(coalesce(p.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, p.product_id, p.buy_price FROM products p)
  WHERE sku_norm <> ''
  QUALIFY row_number() OVER (PARTITION BY sku_norm ORDER BY product_id DESC) = 1
), l AS (
  SELECT l.*, upper(regexp_replace(coalesce(l.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, row_number() OVER (PARTITION BY l.order_id ORDER BY l.line_id) AS rn
  FROM order_lines l
), c AS (
  SELECT l.order_id, sum(coalesce(pm.buy_price, 0) * coalesce(l.quantity, 1)) AS cost
  FROM l LEFT JOIN pm ON pm.sku_norm = l.sku_norm WHERE l.rn <= 4 GROUP BY l.order_id
), f AS (
  SELECT order_id, title, image_url FROM l WHERE rn = 1
), op AS (
  SELECT o.order_id, o.created_day,
         CAST(coalesce(c.cost, 0) AS DECIMAL(38,2)) AS cost,
         coalesce(CASE WHEN o.current_total_price <> 0 THEN o.current_total_price END, o.total_price, 0) AS base,
         f.title, f.image_url
  FROM shop_orders o LEFT JOIN c ON c.order_id = o.order_id LEFT JOIN f ON f.order_id = o.order_id
)
SELECT o.order_id, o.order_number, o.created_at, op.cost,
       CAST(CASE WHEN op.cost <> 0 THEN op.base - op.cost END AS DECIMAL(38,2)) AS profit,
       op.title
FROM shop_orders o JOIN op ON op.order_id = o.order_id
WHERE o.order_id = (SELECT max(order_id) FROM shop_orders)
