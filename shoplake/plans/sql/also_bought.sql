WITH @CHANGES@,
baskets AS (SELECT DISTINCT order_id, sku_id FROM lines_all WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
pairs AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, COUNT(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL),
sold AS (SELECT sku_id, COUNT(*) AS own_orders FROM baskets GROUP BY sku_id)
SELECT sku_id, CAST(row_number() OVER (PARTITION BY sku_id ORDER BY orders DESC, other_sku_id) AS INT) AS rank_no,
       other_sku_id, orders, orders / own_orders AS share
FROM pairs JOIN sold USING (sku_id) QUALIFY rank_no <= 10
