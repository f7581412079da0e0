-- The first page of 25 orders, newest first, with task totals, the match total and page count.
WITH m AS (
  SELECT order_id, order_number, created_at,
         row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_id DESC) AS position
  FROM shop_orders
), tot AS (SELECT count(*) AS total FROM shop_orders)
SELECT CAST(m.position AS BIGINT) AS position, m.order_id, m.order_number, m.created_at,
       count(t.task_id) AS total_tasks,
       count(*) FILTER (WHERE t.state = 'purchased') AS purchased_tasks,
       count(*) FILTER (WHERE t.state = 'failed') AS failed_tasks,
       count(*) FILTER (WHERE t.state = 'needs_mapping') AS unmapped_tasks,
       count(*) FILTER (WHERE t.state = 'verification_required') AS verification_tasks,
       CAST(tot.total AS BIGINT) AS total,
       CAST(greatest(ceil(tot.total / 25.0), 1) AS BIGINT) AS pages
FROM m CROSS JOIN tot LEFT JOIN purchase_tasks t ON t.order_id = m.order_id
WHERE m.position BETWEEN 1 AND 25
GROUP BY ALL
