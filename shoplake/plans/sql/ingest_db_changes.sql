WITH @CHANGES@,
st AS (
  SELECT *, CASE WHEN op IS NULL THEN 'skip' WHEN NOT is_obj THEN 'reject'
                 WHEN NOT regexp_full_match(id_text, '[0-9]+') OR id IS NULL THEN 'reject' ELSE 'ok' END AS status
  FROM norm)
SELECT change_seq, table_name, op_type, status,
       CASE WHEN op IS NULL THEN NULL WHEN NOT is_obj THEN 'bad_data'
            WHEN NOT regexp_full_match(id_text, '[0-9]+') OR id IS NULL THEN 'no_id' END AS reason,
       CASE WHEN status = 'ok' THEN op END AS op, CASE WHEN status = 'ok' THEN id END AS id, event_time
FROM st
