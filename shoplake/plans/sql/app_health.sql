WITH @MESSAGES@,
used AS (
  SELECT *, CASE WHEN has_common THEN common_j ->> '$.vc' END AS version_code,
         status = 'ok' AND start_j IS NOT NULL AND json_type(start_j) = 'OBJECT' AS launch,
         COALESCE(CASE WHEN regexp_full_match(start_j ->> '$.loading_time', '[0-9]+')
                       THEN TRY_CAST(start_j ->> '$.loading_time' AS BIGINT) END, 0) AS loading_ms
  FROM msg WHERE status IN ('ok', 'error')),
timed AS (
  SELECT dt, version_code, loading_ms,
         COUNT(*) OVER (PARTITION BY dt, version_code ORDER BY loading_ms) AS up_to,
         COUNT(*) OVER (PARTITION BY dt, version_code) AS total
  FROM used WHERE launch AND loading_ms > 0),
loading AS (
  SELECT dt, version_code, avg(loading_ms) AS avg_ms, min(loading_ms) FILTER (WHERE 100 * up_to >= 95 * total) AS p95_ms
  FROM timed GROUP BY ALL)
SELECT u.dt, u.version_code, COUNT(DISTINCT mid) AS devices, COUNT(*) FILTER (WHERE status = 'error') AS errors,
       COUNT(DISTINCT mid) FILTER (WHERE status = 'error') AS error_devices, COUNT(*) FILTER (WHERE launch) AS launches,
       any_value(avg_ms) AS avg_loading_ms, any_value(p95_ms) AS p95_loading_ms
FROM used u LEFT JOIN loading l ON u.dt IS NOT DISTINCT FROM l.dt AND u.version_code IS NOT DISTINCT FROM l.version_code
GROUP BY u.dt, u.version_code
