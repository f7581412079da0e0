-- Entries removed when the "queue" list is restored.
SELECT 'queue' AS category, count(*) AS restored FROM hidden_entries WHERE category = 'queue'
