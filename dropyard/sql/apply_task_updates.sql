-- Per stored task, the last accepted update (state not blank after trimming) by seq.
WITH u AS (
  SELECT DISTINCT ON (seq) * FROM task_updates ORDER BY seq
), a AS (
  SELECT * FROM u WHERE length(regexp_replace(coalesce(state, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) > 0
  QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY seq DESC) = 1
)
SELECT a.task_id,
       regexp_replace(a.state, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS state,
       a.error_message, a.supplier_order_id, a.last_action, a.received_at AS updated_at
FROM a WHERE a.task_id IN (SELECT task_id FROM purchase_tasks)
