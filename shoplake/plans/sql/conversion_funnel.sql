WITH @MESSAGES@, @PAGE_VIEWS@,
steps AS (SELECT * FROM (VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'trade'), (5, 'payment'))
          t(step_no, page_id)),
counts AS (
  SELECT s.step_no, s.page_id,
         (SELECT COUNT(DISTINCT mid) FROM pv WHERE pv.page_id = s.page_id
            AND dt BETWEEN '2026-03-09' AND '2026-03-15') AS devices
  FROM steps s)
SELECT step_no, page_id, devices,
       CASE WHEN (SELECT devices FROM counts WHERE step_no = 1) > 0
            THEN 100.0 * devices / (SELECT devices FROM counts WHERE step_no = 1) END AS pct
FROM counts
