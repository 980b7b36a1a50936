WITH @MESSAGES@, @PAGE_VIEWS@, scoped_views AS (SELECT * FROM pv), @VISITS@
SELECT mid, visit_no, start_ts, end_ts, pages, duration_ms, entry_page, exit_page, is_new, channel, dt
FROM visit_rows
