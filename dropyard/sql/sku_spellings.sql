-- Normalized SKUs with two or more distinct raw spellings over lines and products.
WITH raw AS (
  SELECT l.sku AS raw, 1 AS is_line, 0 AS is_product FROM order_lines l
  UNION ALL
  SELECT p.sku, 0, 1 FROM products p
), n AS (
  SELECT raw, upper(regexp_replace(coalesce(raw, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, is_line, is_product
  FROM raw WHERE raw IS NOT NULL
), s AS (
  SELECT sku_norm, raw, sum(is_line) AS lines, sum(is_product) AS products
  FROM n WHERE sku_norm <> '' GROUP BY sku_norm, raw
)
SELECT sku_norm, list_sort(list(raw)) AS spellings,
       CAST(sum(lines) AS BIGINT) AS line_count, CAST(sum(products) AS BIGINT) AS product_count
FROM s GROUP BY sku_norm HAVING count(*) >= 2
