wide AS (
  SELECT l.id AS detail_id, l.order_id, l.sku_id, l.split_total_amount, l.sku_name, h.province_id, h.create_date,
         h.user_id, u.gender AS user_gender,
         CAST(year(TRY_CAST(h.create_date AS DATE)) - year(u.birthday)
              - CASE WHEN month(TRY_CAST(h.create_date AS DATE)) < month(u.birthday)
                       OR (month(TRY_CAST(h.create_date AS DATE)) = month(u.birthday)
                           AND day(TRY_CAST(h.create_date AS DATE)) < day(u.birthday)) THEN 1 ELSE 0 END AS INTEGER)
           AS user_age
  FROM lines l JOIN headers h ON l.order_id = h.id LEFT JOIN users u ON u.id = h.user_id),
window_lines AS (SELECT * FROM wide WHERE create_date BETWEEN '2026-03-09' AND '2026-03-15')
