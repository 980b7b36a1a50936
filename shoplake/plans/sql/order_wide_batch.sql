WITH @CHANGES@
SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num, l.sku_name, l.create_time,
       l.split_total_amount, l.split_activity_amount, l.split_coupon_amount,
       h.province_id, h.order_status, h.user_id, h.total_amount, h.activity_reduce_amount, h.coupon_reduce_amount,
       h.original_total_amount, h.feight_fee, h.feight_fee_reduce, h.expire_time, h.refundable_time,
       h.operate_time, h.create_date, h.create_hour,
       p.name AS province_name, p.area_code AS province_area_code, p.iso_3166_2 AS province_3166_2,
       p.iso_code AS province_iso_code,
       CAST(year(TRY_CAST(h.create_date AS DATE)) - year(u.birthday)
            - CASE WHEN month(TRY_CAST(h.create_date AS DATE)) < month(u.birthday)
                     OR (month(TRY_CAST(h.create_date AS DATE)) = month(u.birthday)
                         AND day(TRY_CAST(h.create_date AS DATE)) < day(u.birthday)) THEN 1 ELSE 0 END AS INTEGER)
         AS user_age,
       u.gender AS user_gender
FROM lines l JOIN headers h ON l.order_id = h.id
LEFT JOIN provinces p ON p.id = h.province_id
LEFT JOIN users u ON u.id = h.user_id
