-- Orders whose number, customer name or tracking number contains "10", ignoring case.
SELECT order_id, order_number, customer_name, tracking_number
FROM shop_orders
WHERE coalesce(order_number ILIKE '%10%', false)
   OR coalesce(customer_name ILIKE '%10%', false)
   OR coalesce(tracking_number ILIKE '%10%', false)
