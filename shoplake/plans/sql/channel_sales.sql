WITH @CHANGES@, @MESSAGES@, @PAGE_VIEWS@,
placed AS (
  SELECT id, user_id, create_date, total_amount,
         epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS created
  FROM headers WHERE id IS NOT NULL),
seen AS (
  SELECT p.*, v.channel
  FROM placed p LEFT JOIN (SELECT TRY_CAST(user_id AS BIGINT) AS uid, ts, log_offset, channel FROM pv) v
    ON v.uid = p.user_id AND v.ts <= p.created
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY v.ts DESC NULLS LAST, v.log_offset DESC) = 1)
SELECT create_date, channel, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS buyers,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS amount
FROM seen GROUP BY ALL
