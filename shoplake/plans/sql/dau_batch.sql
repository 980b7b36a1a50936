WITH @MESSAGES@, @PAGE_VIEWS@, @CHANGES@,
firsts AS (
  SELECT * FROM pv WHERE last_page_id IS NULL AND mid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mid, dt ORDER BY ts, log_offset) = 1)
SELECT f.mid, f.user_id, f.province_id, f.channel, f.is_new, f.model, f.operate_system, f.version_code, f.brand,
       f.page_id, f.page_item, f.page_item_type, f.during_time, f.source_type,
       u.gender AS user_gender,
       CAST(year(CAST(f.dt AS DATE)) - year(u.birthday)
            - CASE WHEN month(CAST(f.dt AS DATE)) < month(u.birthday)
                     OR (month(CAST(f.dt AS DATE)) = month(u.birthday)
                         AND day(CAST(f.dt AS DATE)) < day(u.birthday)) THEN 1 ELSE 0 END AS INTEGER) AS user_age,
       p.name AS province_name, p.iso_code AS province_iso_code, p.iso_3166_2 AS province_3166_2,
       p.area_code AS province_area_code, f.dt, f.hr, f.ts
FROM firsts f
LEFT JOIN users u ON u.id = TRY_CAST(f.user_id AS BIGINT)
LEFT JOIN provinces p ON p.id = TRY_CAST(f.province_id AS BIGINT)
