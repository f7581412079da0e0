-- Each line routed to the active product with the highest id among those whose
-- normalized SKU (white space removed, upper-cased) equals the line's.
WITH act AS (
  SELECT sku_norm, product_id, supplier_url
  FROM (SELECT upper(regexp_replace(coalesce(p.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm, p.product_id, p.supplier_url FROM products p WHERE p.is_active)
  WHERE sku_norm <> ''
  QUALIFY row_number() OVER (PARTITION BY sku_norm ORDER BY product_id DESC) = 1
), l AS (
  SELECT l.line_id, upper(regexp_replace(coalesce(l.sku, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS sku_norm FROM order_lines l
)
SELECT l.line_id, l.sku_norm,
       CASE WHEN a.product_id IS NOT NULL THEN 'queued' ELSE 'needs_mapping' END AS state,
       a.product_id,
       nullif(l.sku_norm, '') AS supplier_item_id,
       a.supplier_url,
       CASE WHEN a.product_id IS NOT NULL THEN NULL
            WHEN l.sku_norm = '' THEN 'No SKU provided'
            ELSE 'SKU ' || l.sku_norm || ' not in products.json catalog' END AS error_message
FROM l LEFT JOIN act a USING (sku_norm)
