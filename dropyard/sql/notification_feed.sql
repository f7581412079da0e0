-- The 50 newest alerts, with metadata that is not a JSON object shown as {}.
WITH r AS (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, notification_id DESC) AS INTEGER) AS rank, *
  FROM notifications
)
SELECT rank, notification_id, event_key, event_type, severity, message,
       CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata ELSE '{}' END AS metadata,
       created_at, read_at, resolved_at
FROM r WHERE rank <= 50
