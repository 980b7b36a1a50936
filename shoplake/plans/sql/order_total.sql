WITH @CHANGES@
SELECT COUNT(*) AS order_count, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS order_amount,
       COUNT(DISTINCT user_id) AS order_user
FROM headers WHERE create_date BETWEEN '2026-03-09' AND '2026-03-15'
