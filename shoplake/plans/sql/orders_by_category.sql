WITH @CHANGES@, @WIDE@,
per AS (SELECT s.category3_name AS category, COUNT(*) AS lines
        FROM window_lines w JOIN sku_info s ON s.id = w.sku_id GROUP BY s.category3_name),
ranked AS (SELECT *, row_number() OVER (ORDER BY lines DESC, category) AS rank_no FROM per)
SELECT category, lines, CAST(rank_no AS INTEGER) AS rank_no FROM ranked WHERE rank_no <= 7
UNION ALL
SELECT 'other', SUM(lines), 8 FROM ranked WHERE rank_no > 7 HAVING COUNT(*) > 0
