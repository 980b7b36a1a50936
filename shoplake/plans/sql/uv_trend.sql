WITH @MESSAGES@, @PAGE_VIEWS@
SELECT dt, COUNT(DISTINCT mid) AS uv FROM pv WHERE dt BETWEEN '2026-03-09' AND '2026-03-15' GROUP BY dt
