-- Tasks per exact state.
SELECT state, count(*) AS tasks FROM purchase_tasks GROUP BY state
