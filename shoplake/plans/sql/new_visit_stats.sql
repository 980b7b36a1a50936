WITH @MESSAGES@, @PAGE_VIEWS@,
scoped_views AS (SELECT * FROM pv WHERE dt BETWEEN '2026-03-09' AND '2026-03-15'), @VISITS@
SELECT is_new, COUNT(*) AS visits, SUM(pages) AS views, COUNT(DISTINCT mid) AS devices,
       100.0 * COUNT(*) FILTER (WHERE pages = 1) / COUNT(*) AS bounce_rate,
       AVG(duration_ms) AS avg_duration_ms, AVG(pages) AS avg_pages
FROM visit_rows GROUP BY is_new
