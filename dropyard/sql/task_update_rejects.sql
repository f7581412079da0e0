-- Updates without a state, and updates naming a task that is not stored.
WITH u AS (SELECT DISTINCT ON (seq) seq, task_id, state FROM task_updates ORDER BY seq)
SELECT seq, task_id,
       CASE WHEN length(regexp_replace(coalesce(state, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) = 0 THEN 'state_required'
            ELSE 'unknown_task' END AS reason
FROM u
WHERE length(regexp_replace(coalesce(state, ''), '[\t\n\x0b\x0c\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) = 0
   OR task_id NOT IN (SELECT task_id FROM purchase_tasks)
