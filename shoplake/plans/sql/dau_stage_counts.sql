WITH @MESSAGES@, @PAGE_VIEWS@
SELECT dt, COUNT(*) AS page_views, COUNT(*) FILTER (WHERE last_page_id IS NULL) AS entry_views,
       COUNT(DISTINCT mid) FILTER (WHERE last_page_id IS NULL) AS device_days
FROM pv GROUP BY dt
