-- The pull-run walk: pages in (page_no, seq) order; a non-object body or a non-empty
-- errors array stops the run untaken (failed); otherwise the walk stops after a page
-- whose hasNextPage is not truthy, or after 25 taken pages.
WITH p AS (
  SELECT seq, run_id, page_no,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json(body) END AS j
  FROM order_pages
), f AS (
  SELECT seq, run_id, page_no,
         j IS NULL OR coalesce(json_type(j, '$.errors') = 'ARRAY' AND json_array_length(j, '$.errors') > 0, false) AS bad,
         CASE json_type(j, '$.data.orders.pageInfo.hasNextPage')
              WHEN 'BOOLEAN' THEN json_extract_string(j, '$.data.orders.pageInfo.hasNextPage') = 'true'
              WHEN 'VARCHAR' THEN length(json_extract_string(j, '$.data.orders.pageInfo.hasNextPage')) > 0
              WHEN 'BIGINT' THEN json_extract_string(j, '$.data.orders.pageInfo.hasNextPage') <> '0'
              WHEN 'UBIGINT' THEN json_extract_string(j, '$.data.orders.pageInfo.hasNextPage') <> '0'
              WHEN 'DOUBLE' THEN CAST(json_extract_string(j, '$.data.orders.pageInfo.hasNextPage') AS DOUBLE) <> 0
              WHEN 'ARRAY' THEN json_array_length(j, '$.data.orders.pageInfo.hasNextPage') > 0
              WHEN 'OBJECT' THEN json_extract(j, '$.data.orders.pageInfo.hasNextPage') <> '{}'
              ELSE false END AS has_next,
         CASE WHEN json_type(j, '$.data.orders.nodes') = 'ARRAY'
              THEN CAST(json_array_length(j, '$.data.orders.nodes') AS INTEGER) END AS node_count
  FROM p
), w AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_no, seq) AS idx FROM f
), s AS (
  SELECT *,
         coalesce(min(idx) FILTER (WHERE bad) OVER (PARTITION BY run_id), 1073741824) AS first_bad,
         least(coalesce(min(idx) FILTER (WHERE NOT bad AND NOT has_next) OVER (PARTITION BY run_id), 1073741824), 25) AS stop
  FROM w
)
SELECT seq, run_id, page_no, idx < first_bad AND idx <= stop AS taken, first_bad <= stop AS run_failed, node_count
FROM s
