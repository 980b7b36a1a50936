WITH @MESSAGES@, @PAGE_VIEWS@,
firsts AS (
  SELECT mid, dt, arg_min(hr, (ts, log_offset)) AS hr
  FROM pv WHERE last_page_id IS NULL AND mid IS NOT NULL GROUP BY mid, dt),
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hr FROM range(24) t(h))
SELECT h.hr,
       (SELECT COUNT(*) FROM firsts f WHERE f.dt = '2026-03-09' AND f.hr = h.hr) AS today,
       (SELECT COUNT(*) FROM firsts f WHERE f.dt = '2026-03-08' AND f.hr = h.hr) AS yesterday,
       (SELECT COUNT(*) FROM firsts f WHERE f.dt = '2026-03-09') AS total
FROM hours h
