WITH @CHANGES@, @WIDE@
SELECT s.spu_id, min(s.spu_name) AS spu_name, COUNT(DISTINCT w.order_id) AS orders
FROM window_lines w JOIN sku_info s ON s.id = w.sku_id
GROUP BY s.spu_id ORDER BY orders DESC, s.spu_id LIMIT 7
