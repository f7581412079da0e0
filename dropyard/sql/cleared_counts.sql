-- Size of each hidden dashboard list.
SELECT count(*) FILTER (WHERE category = 'unfulfilled' AND order_id IS NOT NULL) AS unfulfilled,
       count(*) FILTER (WHERE category = 'mapping' AND order_id IS NOT NULL) AS mapping,
       count(*) FILTER (WHERE category = 'queue' AND order_id IS NOT NULL) AS queue,
       count(*) FILTER (WHERE category = 'processing' AND task_id IS NOT NULL) AS processing
FROM hidden_entries
