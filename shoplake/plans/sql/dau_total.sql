WITH @MESSAGES@, @PAGE_VIEWS@
SELECT COUNT(DISTINCT mid) AS dau FROM pv WHERE last_page_id IS NULL AND dt = '2026-03-09'
