WITH @CHANGES@,
pairs AS (
  SELECT h.id AS order_id, l.id AS detail_id,
         CAST(epoch(try_strptime(l.create_time, '%Y-%m-%d %H:%M:%S'))
              - epoch(try_strptime(h.create_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS gap_seconds
  FROM headers h JOIN lines l ON h.id = l.order_id)
SELECT order_id, detail_id, gap_seconds FROM pairs WHERE gap_seconds IS NULL OR abs(gap_seconds) > 86400
