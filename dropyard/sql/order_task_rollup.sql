-- Task totals per stored order; orders without tasks get zeros.
SELECT o.order_id,
       count(t.task_id) AS total_tasks,
       count(*) FILTER (WHERE t.state = 'purchased') AS purchased_tasks,
       count(*) FILTER (WHERE t.state = 'failed') AS failed_tasks,
       count(*) FILTER (WHERE t.state = 'needs_mapping') AS unmapped_tasks,
       count(*) FILTER (WHERE t.state = 'verification_required') AS verification_tasks
FROM shop_orders o LEFT JOIN purchase_tasks t ON t.order_id = o.order_id
GROUP BY o.order_id
