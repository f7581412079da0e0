-- Supplier orders that bought a line again after its first one.
WITH pm AS (
  SELECT upper(regexp_replace(coalesce(sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, arg_max_null(buy_price, product_id) AS buy_price
  FROM products GROUP BY 1 HAVING sku_norm <> ''
), m AS (
  SELECT task_id, regexp_replace(supplier_order_id, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS s, updated_at AS told_at FROM purchase_tasks
  UNION ALL
  SELECT task_id, regexp_replace(supplier_order_id, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), received_at FROM task_updates WHERE regexp_replace(state, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
), l AS (
  SELECT line_id, sku, min(line_id) OVER (PARTITION BY order_id, split_part(line_key, '/', -1)) AS named FROM order_lines
), b AS (
  SELECT coalesce(l.named, t.line_id) AS line, m.s, m.told_at, t.task_id, t.order_id, t.quantity, l.sku
  FROM m JOIN purchase_tasks t USING (task_id) LEFT JOIN l ON l.line_id = t.line_id
  WHERE m.s <> ''
  QUALIFY row_number() OVER (PARTITION BY line, m.s ORDER BY m.told_at, t.task_id) = 1
), r AS (
  SELECT *, row_number() OVER w AS nr, first_value(s) OVER w AS wanted FROM b WINDOW w AS (PARTITION BY line ORDER BY told_at, s)
)
SELECT line AS line_id, s AS supplier_order_id, order_id, task_id, told_at AS bought_at, wanted AS wanted_order_id,
       CAST(quantity * pm.buy_price AS DECIMAL(38,2)) AS cost
FROM r LEFT JOIN pm ON pm.sku_norm = upper(regexp_replace(coalesce(r.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'))
WHERE nr > 1
