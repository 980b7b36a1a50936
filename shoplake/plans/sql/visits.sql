numbered AS (
  SELECT *,
         SUM(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END)
           OVER (PARTITION BY mid ORDER BY ts, log_offset ROWS UNBOUNDED PRECEDING) AS visit_no,
         row_number() OVER (PARTITION BY mid ORDER BY ts, log_offset) AS rn
  FROM scoped_views WHERE mid IS NOT NULL),
in_visit AS (
  SELECT *, rn - min(rn) OVER (PARTITION BY mid, visit_no) + 1 AS step FROM numbered WHERE visit_no > 0),
visit_rows AS (
  SELECT mid, visit_no, min(ts) AS start_ts, max(ts) AS end_ts, COUNT(*) AS pages,
         SUM(during_time) AS duration_ms, arg_min_null(page_id, rn) AS entry_page,
         arg_max_null(page_id, rn) AS exit_page, arg_min_null(is_new, rn) AS is_new,
         arg_min_null(channel, rn) AS channel,
         strftime(make_timestamp(min(ts) * 1000), '%Y-%m-%d') AS dt
  FROM in_visit GROUP BY mid, visit_no)
