WITH @MESSAGES@, @PAGE_VIEWS@,
active AS (
  SELECT DISTINCT mid, dt FROM pv
  WHERE last_page_id IS NULL AND mid IS NOT NULL AND dt BETWEEN '2026-02-14' AND '2026-03-15'),
cohorts AS (SELECT mid, dt, min(dt) OVER (PARTITION BY mid) AS cohort_dt FROM active),
sizes AS (SELECT cohort_dt, COUNT(DISTINCT mid) AS cohort_size FROM cohorts GROUP BY cohort_dt)
SELECT cohort_dt, CAST(date_diff('day', CAST(cohort_dt AS DATE), CAST(dt AS DATE)) AS INT) AS day_no,
       COUNT(*) AS devices, any_value(cohort_size) AS cohort_size, 100.0 * COUNT(*) / any_value(cohort_size) AS pct
FROM cohorts JOIN sizes USING (cohort_dt) GROUP BY cohort_dt, dt
