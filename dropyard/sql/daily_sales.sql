-- Order measures per (order day, currency); NULLs form their own groups.
SELECT created_day, currency, count(*) AS orders,
       CAST(coalesce(sum(coalesce(current_total_price, total_price, 0)), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(coalesce(refunds_total, 0)), 0) AS DECIMAL(38,2)) AS refunds,
       count(*) FILTER (WHERE upper(financial_status) = 'PAID') AS paid,
       count(*) FILTER (WHERE upper(fulfillment_status) IN ('FULFILLED', 'PARTIALLY_FULFILLED')) AS fulfilled,
       count(*) FILTER (WHERE upper(delivery_status) = 'DELIVERED') AS delivered,
       CAST(coalesce(sum(coalesce(item_count, 0)), 0) AS BIGINT) AS items
FROM shop_orders GROUP BY created_day, currency
