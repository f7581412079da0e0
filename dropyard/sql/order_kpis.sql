-- Headline order measures, with "today" the UTC date of 2026-07-15T00:00:00Z.
WITH h AS (
  SELECT DISTINCT order_id FROM hidden_entries WHERE category = 'unfulfilled' AND order_id IS NOT NULL
), o AS (
  SELECT s.*, h.order_id IS NOT NULL AS hidden,
         coalesce(upper(s.fulfillment_status) IN ('FULFILLED', 'PARTIALLY_FULFILLED'), false) AS ful
  FROM shop_orders s LEFT JOIN h ON h.order_id = s.order_id
)
SELECT count(*) AS total_orders,
       CAST(coalesce(sum(coalesce(current_total_price, total_price, 0)), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(coalesce(refunds_total, 0)), 0) AS DECIMAL(38,2)) AS refunds,
       count(*) FILTER (WHERE upper(financial_status) = 'PAID') AS paid,
       count(*) FILTER (WHERE ful) AS fulfilled,
       count(*) FILTER (WHERE NOT ful AND NOT hidden) AS unfulfilled_visible,
       count(*) FILTER (WHERE upper(delivery_status) = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE created_day = DATE '2026-07-15') AS orders_today,
       CAST(coalesce(sum(CASE WHEN created_day = DATE '2026-07-15' THEN coalesce(item_count, 0) END), 0) AS BIGINT) AS items_today
FROM o
