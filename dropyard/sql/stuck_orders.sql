-- Open orders with the first step at which any of their lines stands.
WITH t AS (
  SELECT line_id, lower(regexp_replace(arg_min(state, task_id), '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS s, arg_min(updated_at, task_id) AS updated_at
  FROM purchase_tasks GROUP BY line_id
), o AS (
  SELECT * FROM shop_orders
  WHERE cancelled_at IS NULL AND coalesce(upper(fulfillment_status), '') NOT IN ('FULFILLED', 'PARTIALLY_FULFILLED')
), l AS (
  SELECT o.order_id,
         CASE WHEN t.line_id IS NULL OR s = 'needs_mapping' THEN 1
              WHEN s IN ('failed', 'verification_required') THEN 2
              WHEN s IN ('queued', 'retry', 'retry_scheduled') THEN 3
              WHEN starts_with(s, 'processing') THEN 4
              WHEN s = 'purchased' THEN 6 ELSE 5 END AS nr,
         CASE WHEN t.line_id IS NULL THEN o.created_at ELSE t.updated_at END AS since
  FROM order_lines JOIN o USING (order_id) LEFT JOIN t USING (line_id)
), held AS (
  SELECT order_id, nr, count(*) AS lines, min(since) AS since FROM l
  GROUP BY order_id, nr QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY nr) = 1
)
SELECT o.order_id, o.order_number,
       coalesce(['mapping', 'help', 'queue', 'buying', 'other', 'delivery'][nr], '') AS step,
       coalesce(lines, 0) AS lines, CASE WHEN nr IS NULL THEN o.created_at ELSE since END AS since
FROM o LEFT JOIN held USING (order_id)
