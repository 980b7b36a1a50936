WITH @MESSAGES@, @PAGE_VIEWS@
SELECT channel, COUNT(*) AS pv FROM pv WHERE dt BETWEEN '2026-03-09' AND '2026-03-15' GROUP BY channel
