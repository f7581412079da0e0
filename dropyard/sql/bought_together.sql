-- Pairs of SKUs that share an order.
WITH h AS (
  SELECT DISTINCT order_id, upper(regexp_replace(coalesce(sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku FROM order_lines WHERE upper(regexp_replace(coalesce(sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) <> ''
), n AS (
  SELECT sku, count(*) AS c FROM h GROUP BY sku
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders, any_value(na.c) AS orders_a, any_value(nb.c) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / (any_value(na.c)::DOUBLE * any_value(nb.c)) AS lift
FROM h a JOIN h b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN n na ON na.sku = a.sku JOIN n nb ON nb.sku = b.sku
GROUP BY a.sku, b.sku
