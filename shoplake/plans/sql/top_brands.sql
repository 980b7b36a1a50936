WITH @CHANGES@, @WIDE@
SELECT s.tm_id, min(s.tm_name) AS tm_name, COUNT(DISTINCT w.order_id) AS orders
FROM window_lines w JOIN sku_info s ON s.id = w.sku_id
GROUP BY s.tm_id ORDER BY orders DESC, s.tm_id LIMIT 7
