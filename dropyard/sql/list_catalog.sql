-- Every product numbered by raw name (NULL first), then id.
SELECT CAST(row_number() OVER (ORDER BY product_name ASC NULLS FIRST, product_id) AS INTEGER) AS position,
       product_id, sku, product_name, is_active, buy_price, sell_price
FROM products
