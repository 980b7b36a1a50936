raw_msg AS (SELECT DISTINCT log_offset, recv_time, value FROM app_log),
obj_msg AS (
  SELECT log_offset, recv_time, value,
         COALESCE(json_valid(value) AND try(json_type(value)) = 'OBJECT', false) AS is_obj
  FROM raw_msg),
part_msg AS (
  SELECT *,
         CASE WHEN is_obj THEN try(json_extract(value, '$.err')) END AS err_j,
         CASE WHEN is_obj THEN try(json_extract(value, '$.common')) END AS common_j,
         CASE WHEN is_obj THEN try(json_extract(value, '$.ts')) END AS ts_j,
         CASE WHEN is_obj THEN try(json_extract(value, '$.page')) END AS page_j,
         CASE WHEN is_obj THEN try(json_extract(value, '$.start')) END AS start_j,
         CASE WHEN is_obj THEN try(json_extract(value, '$.displays')) END AS displays_j,
         CASE WHEN is_obj THEN try(json_extract(value, '$.actions')) END AS actions_j
  FROM obj_msg),
typed_msg AS (
  SELECT *,
         CASE WHEN json_type(ts_j) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST(ts_j AS VARCHAR) AS BIGINT)
              WHEN json_type(ts_j) = 'VARCHAR' AND regexp_full_match(ts_j ->> '$', '[0-9]+')
                THEN TRY_CAST(ts_j ->> '$' AS BIGINT) END AS ts,
         (err_j IS NOT NULL AND json_type(err_j) <> 'NULL') AS has_err,
         (common_j IS NOT NULL AND json_type(common_j) = 'OBJECT') AS has_common
  FROM part_msg),
msg AS (
  SELECT *,
         CASE WHEN NOT is_obj THEN 'reject' WHEN has_err THEN 'error'
              WHEN NOT has_common OR ts IS NULL THEN 'reject' ELSE 'ok' END AS status,
         CASE WHEN NOT is_obj THEN 'bad_json' WHEN has_err THEN NULL
              WHEN NOT has_common THEN 'no_common' WHEN ts IS NULL THEN 'no_ts' END AS reason,
         CASE WHEN has_common THEN common_j ->> '$.mid' END AS mid,
         CASE WHEN has_common THEN common_j ->> '$.uid' END AS user_id,
         strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS dt,
         strftime(make_timestamp(ts * 1000), '%H') AS hr
  FROM typed_msg)
