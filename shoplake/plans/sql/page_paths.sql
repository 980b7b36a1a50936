WITH @MESSAGES@, @PAGE_VIEWS@,
scoped_views AS (SELECT * FROM pv WHERE dt BETWEEN '2026-03-09' AND '2026-03-15'), @VISITS@,
pairs AS (
  SELECT step, page_id AS source,
         lead(page_id) OVER (PARTITION BY mid, visit_no ORDER BY rn) AS target,
         lead(rn) OVER (PARTITION BY mid, visit_no ORDER BY rn) AS next_rn
  FROM in_visit)
SELECT step, source, target, COUNT(*) AS value FROM pairs WHERE next_rn IS NOT NULL GROUP BY step, source, target
