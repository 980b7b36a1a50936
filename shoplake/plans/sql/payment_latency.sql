WITH @CHANGES@,
payments AS (
  SELECT change_seq, TRY_CAST(data ->> '$.order_id' AS BIGINT) AS order_id,
         COALESCE(TRY_CAST(data ->> '$.total_amount' AS DECIMAL(16,2)), 0) AS total_amount,
         data ->> '$.create_time' AS create_time
  FROM routed WHERE kind = 'fact' AND table_name = 'payment_info' AND op = 'I'
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(data ->> '$.id' AS BIGINT) ORDER BY change_seq) = 1),
paid AS (
  SELECT split_part(p.create_time, ' ', 1) AS pay_date, h.province_id, p.total_amount,
         CAST(epoch(try_strptime(p.create_time, '%Y-%m-%d %H:%M:%S'))
              - epoch(try_strptime(h.create_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS s
  FROM payments p JOIN headers h ON h.id = p.order_id)
SELECT pay_date, d.province_id, v.name AS province_name, payments, paid_amount, avg_minutes, max_minutes,
       within_15m, within_60m
FROM (SELECT pay_date, province_id, count(*) AS payments, sum(total_amount) AS paid_amount,
             avg(s) / 60.0 AS avg_minutes, max(s) / 60.0 AS max_minutes,
             count(*) FILTER (WHERE s <= 900) AS within_15m, count(*) FILTER (WHERE s <= 3600) AS within_60m
      FROM paid GROUP BY pay_date, province_id) d
LEFT JOIN provinces v ON v.id = d.province_id
