WITH @CHANGES@,
moves AS (
  SELECT DISTINCT change_seq, id,
         CAST(CAST(to_timestamp(ts) AS DATE) AS VARCHAR) AS dt,
         old ->> '$.order_status' AS from_status, data ->> '$.order_status' AS to_status
  FROM routed
  WHERE kind = 'fact' AND table_name = 'order_info' AND op = 'U' AND is_obj)
SELECT dt, from_status, to_status,
       CASE from_status WHEN '1001' THEN 'unpaid' WHEN '1002' THEN 'paid' WHEN '1003' THEN 'cancelled'
            WHEN '1004' THEN 'finished' END AS from_name,
       CASE to_status WHEN '1001' THEN 'unpaid' WHEN '1002' THEN 'paid' WHEN '1003' THEN 'cancelled'
            WHEN '1004' THEN 'finished' END AS to_name,
       count(DISTINCT id) AS orders, count(*) AS changes
FROM moves
WHERE from_status IS NOT NULL AND to_status IS NOT NULL AND from_status <> to_status
GROUP BY ALL
