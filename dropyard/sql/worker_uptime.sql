-- Stretches of heartbeats at most 120 seconds apart, split at midnight (UTC).
WITH b AS (
  SELECT DISTINCT worker_id, epoch_us(received_at) AS beat FROM worker_heartbeats
), s AS (
  SELECT *, coalesce(beat > lag(beat) OVER w + 120000000, true)::INT AS starts FROM b WINDOW w AS (PARTITION BY worker_id ORDER BY beat)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY worker_id ORDER BY beat) AS stretch FROM s
), r AS (
  SELECT worker_id, min(beat) AS a, max(beat) + 120000000 AS z FROM n GROUP BY worker_id, stretch
), d AS (
  SELECT *, unnest(range(a // 86400000000, (z - 1) // 86400000000 + 1)) AS d FROM r
)
SELECT worker_id, DATE '1970-01-01' + d::INT AS day,
       sum(least(z, (d + 1) * 86400000000) - greatest(a, d * 86400000000)) / 1e6 AS online_seconds,
       count(*) FILTER ((z - 1) // 86400000000 = d) AS dropouts
FROM d GROUP BY worker_id, d
