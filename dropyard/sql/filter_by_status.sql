-- Orders not fulfilled (NULL status included) and not hidden under "unfulfilled".
SELECT order_id, fulfillment_status, financial_status
FROM shop_orders o
WHERE NOT coalesce(upper(fulfillment_status) IN ('FULFILLED', 'PARTIALLY_FULFILLED'), false)
  AND order_id NOT IN (SELECT order_id FROM hidden_entries WHERE category = 'unfulfilled' AND order_id IS NOT NULL)
