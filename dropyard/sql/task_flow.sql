-- Moves between task states, each measured from when the task entered the state it left.
WITH u AS (
  SELECT u.seq, u.task_id, lower(regexp_replace(u.state, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS to_state, u.received_at,
         lower(regexp_replace(t.state, '^[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS stored, t.updated_at
  FROM (SELECT DISTINCT ON (seq) * FROM task_updates ORDER BY seq) u JOIN purchase_tasks t USING (task_id)
), a AS (
  SELECT *, coalesce(lag(to_state) OVER (PARTITION BY task_id ORDER BY seq), stored) AS from_state
  FROM u WHERE to_state <> ''
), m AS (
  SELECT *, coalesce(lag(received_at) OVER (PARTITION BY task_id ORDER BY seq), updated_at) AS entered
  FROM a WHERE from_state <> to_state
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT task_id) AS tasks,
       sum(epoch_us(received_at) - epoch_us(entered)) / count(*) / 1e6 AS avg_seconds
FROM m GROUP BY ALL
