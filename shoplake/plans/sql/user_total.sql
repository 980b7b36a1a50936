WITH @CHANGES@,
reg AS (SELECT * FROM users WHERE create_date <= DATE '2026-03-15'),
win AS (SELECT * FROM headers WHERE create_date BETWEEN '2026-03-09' AND '2026-03-15'),
firsts AS (SELECT user_id, min(create_date) AS first_date FROM headers WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT (SELECT COUNT(*) FROM reg) AS user_total,
       (SELECT COUNT(*) FROM reg WHERE create_date >= DATE '2026-03-09') AS new_user_count,
       (SELECT COUNT(DISTINCT user_id) FROM win) AS order_user_total,
       (SELECT COUNT(*) FROM firsts WHERE first_date BETWEEN '2026-03-09' AND '2026-03-15') AS new_order_user_count,
       CASE WHEN (SELECT COUNT(DISTINCT user_id) FROM win) > 0
            THEN CAST((SELECT SUM(total_amount) FROM win) AS DOUBLE) / (SELECT COUNT(DISTINCT user_id) FROM win)
       END AS pct
