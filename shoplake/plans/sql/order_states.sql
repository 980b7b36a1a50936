order_changes AS (
  SELECT id AS order_id, change_seq, ts, op, TRY_CAST(data ->> '$.user_id' AS BIGINT) AS user_id,
         TRY_CAST(data ->> '$.province_id' AS BIGINT) AS province_id,
         COALESCE(TRY_CAST(data ->> '$.total_amount' AS DECIMAL(16,2)), 0) AS total_amount,
         data ->> '$.order_status' AS order_status, data ->> '$.create_time' AS create_time
  FROM routed WHERE kind = 'fact' AND table_name = 'order_info' AND id IS NOT NULL),
status_times AS (
  SELECT order_id,
         to_timestamp(arg_min(ts, change_seq) FILTER (WHERE op <> 'D' AND order_status = '1002')) AS paid_time,
         to_timestamp(arg_min(ts, change_seq) FILTER (WHERE op <> 'D' AND order_status = '1003')) AS cancelled_time,
         to_timestamp(arg_min(ts, change_seq) FILTER (WHERE op <> 'D' AND order_status = '1004')) AS finished_time
  FROM order_changes GROUP BY order_id),
order_states AS (
  SELECT order_id, user_id, province_id, total_amount, order_status, create_time, paid_time, cancelled_time,
         finished_time, op = 'D' AS deleted, change_seq
  FROM order_changes JOIN status_times USING (order_id)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1)
