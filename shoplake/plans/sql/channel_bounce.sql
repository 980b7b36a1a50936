WITH @MESSAGES@, @PAGE_VIEWS@,
scoped_views AS (SELECT * FROM pv WHERE dt BETWEEN '2026-03-09' AND '2026-03-15'), @VISITS@
SELECT channel, COUNT(*) AS visits, COUNT(*) FILTER (WHERE pages = 1) AS bounces,
       100.0 * COUNT(*) FILTER (WHERE pages = 1) / COUNT(*) AS bounce_rate
FROM visit_rows GROUP BY channel
