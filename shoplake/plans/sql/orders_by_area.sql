WITH @CHANGES@, @WIDE@
SELECT w.province_id, p.name AS province_name, COUNT(DISTINCT w.order_id) AS orders
FROM window_lines w LEFT JOIN provinces p ON p.id = w.province_id
GROUP BY w.province_id, p.name
