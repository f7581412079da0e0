-- Purchased tasks per matched product (highest-id product per normalized SKU).
WITH pm AS (
  SELECT sku_norm, product_id, buy_price
  FROM (SELECT upper(regexp_replace(coalesce(p.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, p.product_id, p.buy_price FROM products p)
  WHERE sku_norm <> ''
  QUALIFY row_number() OVER (PARTITION BY sku_norm ORDER BY product_id DESC) = 1
), t AS (
  SELECT t.quantity, upper(regexp_replace(coalesce(l.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm
  FROM purchase_tasks t LEFT JOIN order_lines l ON l.line_id = t.line_id
  WHERE t.state = 'purchased'
)
SELECT pm.product_id, count(*) AS purchased_tasks, CAST(sum(t.quantity) AS BIGINT) AS units,
       CAST(sum(t.quantity * pm.buy_price) AS DECIMAL(38,2)) AS spend
FROM t LEFT JOIN pm ON pm.sku_norm = t.sku_norm
GROUP BY pm.product_id
