-- Unmapped lines grouped by order, newest order first.
WITH act AS (
  SELECT DISTINCT upper(regexp_replace(coalesce(p.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm FROM products p WHERE p.is_active
), u AS (
  SELECT l.line_id, l.order_id, l.sku, upper(regexp_replace(coalesce(l.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, l.title
  FROM order_lines l
  WHERE l.order_id IN (SELECT order_id FROM shop_orders)
    AND l.order_id NOT IN (SELECT order_id FROM hidden_entries WHERE category = 'mapping' AND order_id IS NOT NULL)
), r AS (
  SELECT u.*, CASE WHEN u.sku_norm = '' THEN 'missing_sku'
                   WHEN u.sku_norm NOT IN (SELECT sku_norm FROM act WHERE sku_norm <> '') THEN 'not_found' END AS reason
  FROM u
), g AS (
  SELECT order_id, CAST(count(*) AS INTEGER) AS missing_lines, list_sort(list(line_id)) AS line_ids,
         list_sort(list(DISTINCT sku_norm) FILTER (WHERE sku_norm <> '')) AS missing_skus
  FROM r WHERE reason IS NOT NULL GROUP BY order_id
)
SELECT CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.order_id DESC) AS BIGINT) AS position,
       o.order_id, o.order_number, o.customer_name, o.created_at, g.missing_lines, g.line_ids,
       coalesce(g.missing_skus, []) AS missing_skus
FROM g JOIN shop_orders o ON o.order_id = g.order_id
