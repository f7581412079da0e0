-- Orders with an id above 0, numbered by id.
SELECT CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS position,
       order_id, order_key, order_number, customer_name, current_total_price, total_price, currency,
       item_count, created_at, financial_status, fulfillment_status
FROM shop_orders WHERE order_id > 0
