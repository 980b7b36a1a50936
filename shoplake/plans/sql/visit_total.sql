WITH @MESSAGES@, @PAGE_VIEWS@
SELECT COUNT(*) AS pv_count, COUNT(DISTINCT mid) AS uv_count,
       COUNT(DISTINCT mid) FILTER (WHERE is_new = '1') AS new_count
FROM pv WHERE dt BETWEEN '2026-03-09' AND '2026-03-15'
