-- Each worker's latest heartbeat and whether it is under 120 s old at 2026-07-15T00:00:00Z.
WITH w AS (
  SELECT worker_id, max(received_at) AS last_heartbeat_at FROM worker_heartbeats GROUP BY worker_id
), a AS (
  SELECT *, greatest(CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-15 00:00:00+00') - epoch_us(last_heartbeat_at)) / 1000000.0) AS BIGINT), 0) AS age
  FROM w
)
SELECT worker_id, last_heartbeat_at, CAST(age AS BIGINT) AS age_seconds, age < 120 AS online FROM a
