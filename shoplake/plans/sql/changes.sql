chg AS (SELECT DISTINCT change_seq, xid, db_name, table_name, op_type, ts, data, old FROM db_changes),
norm0 AS (
  SELECT *,
         CASE WHEN db_name = 'shop' THEN CASE op_type WHEN 'insert' THEN 'I' WHEN 'bootstrap-insert' THEN 'I'
              WHEN 'update' THEN 'U' WHEN 'delete' THEN 'D' END END AS op,
         COALESCE(json_valid(data) AND try(json_type(data)) = 'OBJECT', false) AS is_obj,
         to_timestamp(ts) AS event_time
  FROM chg),
norm1 AS (SELECT *, CASE WHEN is_obj THEN try(json_extract(data, '$.id')) END AS id_j FROM norm0),
norm AS (
  SELECT *, id_j ->> '$' AS id_text,
         CASE WHEN json_type(id_j) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST(id_j AS VARCHAR) AS BIGINT)
              WHEN json_type(id_j) = 'VARCHAR' THEN TRY_CAST(id_j ->> '$' AS BIGINT) END AS id
  FROM norm1),
rules AS (
  SELECT table_name, kind, CASE WHEN bool_or(since_time IS NULL) THEN NULL ELSE min(since_time) END AS since_time
  FROM route_tables GROUP BY table_name, kind),
routed AS (
  SELECT n.*, r.kind,
         CASE WHEN r.kind = 'fact' THEN 'DWD_' || upper(n.table_name) || '_' || n.op
              ELSE 'DIM:' || upper(n.table_name) || ':' || CAST(n.id AS VARCHAR) END AS target
  FROM norm n JOIN rules r
    ON n.table_name = r.table_name AND (r.since_time IS NULL OR r.since_time <= n.event_time)
  WHERE n.op IS NOT NULL),
headers_all AS (
  SELECT change_seq,
         TRY_CAST(data ->> '$.id' AS BIGINT) AS id, TRY_CAST(data ->> '$.province_id' AS BIGINT) AS province_id,
         data ->> '$.order_status' AS order_status, TRY_CAST(data ->> '$.user_id' AS BIGINT) AS user_id,
         COALESCE(TRY_CAST(data ->> '$.total_amount' AS DECIMAL(16,2)), 0) AS total_amount,
         COALESCE(TRY_CAST(data ->> '$.activity_reduce_amount' AS DECIMAL(16,2)), 0) AS activity_reduce_amount,
         COALESCE(TRY_CAST(data ->> '$.coupon_reduce_amount' AS DECIMAL(16,2)), 0) AS coupon_reduce_amount,
         COALESCE(TRY_CAST(data ->> '$.original_total_amount' AS DECIMAL(16,2)), 0) AS original_total_amount,
         COALESCE(TRY_CAST(data ->> '$.feight_fee' AS DECIMAL(16,2)), 0) AS feight_fee,
         COALESCE(TRY_CAST(data ->> '$.feight_fee_reduce' AS DECIMAL(16,2)), 0) AS feight_fee_reduce,
         data ->> '$.expire_time' AS expire_time, data ->> '$.refundable_time' AS refundable_time,
         data ->> '$.create_time' AS create_time, data ->> '$.operate_time' AS operate_time,
         split_part(data ->> '$.create_time', ' ', 1) AS create_date,
         substr(split_part(data ->> '$.create_time', ' ', 2), 1, 2) AS create_hour
  FROM routed WHERE kind = 'fact' AND table_name = 'order_info' AND op = 'I'),
lines_all AS (
  SELECT change_seq,
         TRY_CAST(data ->> '$.id' AS BIGINT) AS id, TRY_CAST(data ->> '$.order_id' AS BIGINT) AS order_id,
         TRY_CAST(data ->> '$.sku_id' AS BIGINT) AS sku_id,
         COALESCE(TRY_CAST(data ->> '$.order_price' AS DECIMAL(16,2)), 0) AS order_price,
         COALESCE(CASE WHEN regexp_full_match(data ->> '$.sku_num', '[0-9]+')
                       THEN TRY_CAST(data ->> '$.sku_num' AS BIGINT) END, 0) AS sku_num,
         data ->> '$.sku_name' AS sku_name, data ->> '$.create_time' AS create_time,
         COALESCE(TRY_CAST(data ->> '$.split_total_amount' AS DECIMAL(16,2)), 0) AS split_total_amount,
         COALESCE(TRY_CAST(data ->> '$.split_activity_amount' AS DECIMAL(16,2)), 0) AS split_activity_amount,
         COALESCE(TRY_CAST(data ->> '$.split_coupon_amount' AS DECIMAL(16,2)), 0) AS split_coupon_amount
  FROM routed WHERE kind = 'fact' AND table_name = 'order_detail' AND op = 'I'),
headers AS (SELECT * FROM headers_all QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq) = 1),
lines AS (SELECT * FROM lines_all QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq) = 1),
dims AS (
  SELECT upper(table_name) AS dim_table, id_text AS id, data, op, change_seq
  FROM routed WHERE kind = 'dim' AND is_obj AND id_text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(table_name), id_text ORDER BY change_seq DESC) = 1),
users AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, data ->> '$.login_name' AS login_name, data ->> '$.nick_name' AS nick_name,
         data ->> '$.name' AS name, data ->> '$.phone_num' AS phone_num, data ->> '$.email' AS email,
         data ->> '$.user_level' AS user_level, data ->> '$.gender' AS gender,
         CASE WHEN regexp_full_match(data ->> '$.birthday', '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(data ->> '$.birthday' AS DATE) END AS birthday,
         data ->> '$.create_time' AS create_time,
         CASE WHEN regexp_full_match(split_part(data ->> '$.create_time', ' ', 1), '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(split_part(data ->> '$.create_time', ' ', 1) AS DATE) END AS create_date,
         data ->> '$.operate_time' AS operate_time, change_seq
  FROM dims WHERE dim_table = 'USER_INFO' AND op <> 'D')
