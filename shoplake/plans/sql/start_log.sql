WITH @MESSAGES@
SELECT log_offset,
       common_j ->> '$.mid' AS mid, common_j ->> '$.uid' AS user_id, common_j ->> '$.ar' AS province_id,
       common_j ->> '$.ch' AS channel, common_j ->> '$.is_new' AS is_new, common_j ->> '$.md' AS model,
       common_j ->> '$.os' AS operate_system, common_j ->> '$.vc' AS version_code, common_j ->> '$.ba' AS brand,
       start_j ->> '$.entry' AS entry, start_j ->> '$.open_ad_id' AS open_ad_id,
       COALESCE(CASE WHEN regexp_full_match(start_j ->> '$.loading_time', '[0-9]+')
                     THEN TRY_CAST(start_j ->> '$.loading_time' AS BIGINT) END, 0) AS loading_time_ms,
       COALESCE(CASE WHEN regexp_full_match(start_j ->> '$.open_ad_ms', '[0-9]+')
                     THEN TRY_CAST(start_j ->> '$.open_ad_ms' AS BIGINT) END, 0) AS open_ad_ms,
       COALESCE(CASE WHEN regexp_full_match(start_j ->> '$.open_ad_skip_ms', '[0-9]+')
                     THEN TRY_CAST(start_j ->> '$.open_ad_skip_ms' AS BIGINT) END, 0) AS open_ad_skip_ms,
       ts
FROM msg WHERE status = 'ok' AND start_j IS NOT NULL AND json_type(start_j) = 'OBJECT'
