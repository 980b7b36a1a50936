WITH @CHANGES@
SELECT COALESCE(h.id, l.order_id) AS order_id, l.id AS detail_id,
       CASE WHEN h.here AND l.here THEN 'matched'
            WHEN h.here THEN 'header_only' ELSE 'line_only' END AS status,
       CASE WHEN h.here AND l.here
            THEN CAST(epoch(try_strptime(l.create_time, '%Y-%m-%d %H:%M:%S'))
                    - epoch(try_strptime(h.create_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS gap_seconds
FROM (SELECT *, TRUE AS here FROM headers) h FULL OUTER JOIN (SELECT *, TRUE AS here FROM lines) l ON h.id = l.order_id
