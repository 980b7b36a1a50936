WITH @MESSAGES@, @PAGE_VIEWS@,
firsts AS (
  SELECT mid, dt, arg_min(hr, (ts, log_offset)) AS hr
  FROM pv WHERE last_page_id IS NULL AND mid IS NOT NULL GROUP BY mid, dt)
SELECT hr, COUNT(*) AS devices FROM firsts WHERE dt = '2026-03-09' GROUP BY hr
