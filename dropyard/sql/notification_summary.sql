-- Open unread alerts, open unread new-order alerts, open critical alerts, latest time.
SELECT count(*) FILTER (WHERE read_at IS NULL AND resolved_at IS NULL) AS unread_total,
       count(*) FILTER (WHERE read_at IS NULL AND resolved_at IS NULL AND event_type = 'order_placed') AS unread_new_orders,
       count(*) FILTER (WHERE severity = 'critical' AND resolved_at IS NULL) AS open_critical,
       max(created_at) AS latest_event_at
FROM notifications
