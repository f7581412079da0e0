-- Task buckets, leaving out queued tasks of orders hidden from the queue list and
-- unmapped tasks of orders hidden from the mapping list.
WITH h AS (
  SELECT DISTINCT category, order_id FROM hidden_entries
  WHERE category IN ('queue', 'mapping') AND order_id IS NOT NULL
), t AS (
  SELECT t.* FROM purchase_tasks t
  WHERE NOT EXISTS (
    SELECT 1 FROM h WHERE h.order_id = t.order_id
      AND ((lower(t.state) = 'queued' AND h.category = 'queue')
        OR (lower(t.state) = 'needs_mapping' AND h.category = 'mapping')))
)
SELECT count(*) FILTER (WHERE state = 'queued') AS queue,
       count(*) FILTER (WHERE state = 'needs_mapping') AS needs_mapping,
       count(*) FILTER (WHERE state = 'verification_required') AS verification,
       count(*) FILTER (WHERE state = 'purchased') AS purchased,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE starts_with(state, 'processing')) AS processing
FROM t
