-- The alert each accepted update raises, from its raw state lower-cased.
WITH u AS (
  SELECT DISTINCT ON (seq) seq, task_id, state, error_message, last_action FROM task_updates ORDER BY seq
), a AS (
  SELECT *, lower(state) AS s,
         lower(coalesce(error_message, '') || ' ' || coalesce(last_action, '')) AS txt
  FROM u WHERE length(regexp_replace(coalesce(state, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) > 0
)
SELECT seq, task_id,
       CASE WHEN s = 'verification_required' THEN 'verification_required'
            WHEN s = 'needs_mapping' THEN 'mapping_required'
            WHEN s = 'purchased' THEN 'fulfillment_succeeded'
            WHEN s = 'failed' AND contains(txt, 'payment') THEN 'payment_failed'
            WHEN s = 'failed' AND contains(txt, 'tracking') THEN 'tracking_failed'
            WHEN s = 'failed' THEN 'fulfillment_failed'
            WHEN starts_with(s, 'processing') THEN 'fulfillment_started'
            WHEN s IN ('retry', 'retry_scheduled') THEN 'retry_scheduled' END AS event_type,
       s = 'purchased' AS resolves
FROM a
