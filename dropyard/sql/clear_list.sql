-- Unfulfilled orders not yet hidden, cleared at 2026-07-15, with the list size afterwards.
WITH old AS (
  SELECT DISTINCT order_id FROM hidden_entries WHERE category = 'unfulfilled' AND order_id IS NOT NULL
), new AS (
  SELECT DISTINCT order_id FROM shop_orders
  WHERE NOT coalesce(upper(fulfillment_status) IN ('FULFILLED', 'PARTIALLY_FULFILLED'), false)
    AND order_id NOT IN (SELECT order_id FROM old)
)
SELECT 'unfulfilled' AS category, order_id, CAST(NULL AS BIGINT) AS task_id,
       TIMESTAMPTZ '2026-07-15 00:00:00+00' AS cleared_at,
       (SELECT count(*) FROM old) + (SELECT count(*) FROM new) AS hidden_total
FROM new
