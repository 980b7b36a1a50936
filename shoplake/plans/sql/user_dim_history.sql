WITH @CHANGES@,
started AS (
  SELECT *, max(ts) OVER (PARTITION BY id_text ORDER BY change_seq) AS valid_from
  FROM routed WHERE kind = 'dim' AND upper(table_name) = 'USER_INFO' AND is_obj AND id_text IS NOT NULL),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY id_text ORDER BY change_seq) AS valid_to FROM started)
SELECT TRY_CAST(id_text AS BIGINT) AS id, to_timestamp(valid_from) AS valid_from, to_timestamp(valid_to) AS valid_to,
       data ->> '$.login_name' AS login_name, data ->> '$.nick_name' AS nick_name, data ->> '$.name' AS name,
       data ->> '$.phone_num' AS phone_num, data ->> '$.email' AS email, data ->> '$.user_level' AS user_level,
       data ->> '$.gender' AS gender,
       CASE WHEN regexp_full_match(data ->> '$.birthday', '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(data ->> '$.birthday' AS DATE) END AS birthday,
       data ->> '$.create_time' AS create_time, data ->> '$.operate_time' AS operate_time, change_seq
FROM periods WHERE op <> 'D' AND (valid_to IS NULL OR valid_to > valid_from)
