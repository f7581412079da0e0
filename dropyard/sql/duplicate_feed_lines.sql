-- Lines of one order whose keys differ but end in the same segment, one a gid:// id.
WITH l AS (
  SELECT order_id, line_id, line_key, regexp_extract(line_key, '[^/]*$') AS seg,
         starts_with(line_key, 'gid://') AS gid
  FROM order_lines
)
SELECT a.order_id, a.line_key AS key_a, b.line_key AS key_b, a.line_id AS line_id_a, b.line_id AS line_id_b
FROM l a JOIN l b ON a.order_id = b.order_id AND a.seg = b.seg
WHERE a.line_key <> b.line_key AND (a.gid OR b.gid)
  AND (a.gid, length(a.line_key), a.line_key) < (b.gid, length(b.line_key), b.line_key)
