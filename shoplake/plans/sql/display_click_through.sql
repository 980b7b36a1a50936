WITH @MESSAGES@, @PAGE_VIEWS@, scoped_views AS (SELECT * FROM pv), @VISITS@,
shown_items AS (
  SELECT log_offset, unnest(json_extract(displays_j, '$[*]')) AS d
  FROM msg
  WHERE status = 'ok' AND page_j IS NOT NULL AND json_type(page_j) = 'OBJECT' AND json_type(displays_j) = 'ARRAY'),
shown AS (
  SELECT n.mid, n.visit_no, n.rn, x.d ->> '$.display_type' AS display_type, x.d ->> '$.pos_id' AS pos_id,
         x.d ->> '$.item' AS item, x.d ->> '$.item_type' AS item_type
  FROM numbered n JOIN shown_items x ON x.log_offset = n.log_offset
  WHERE n.visit_no > 0),
flagged AS (
  SELECT s.display_type, s.pos_id,
         EXISTS (SELECT 1 FROM numbered v
                 WHERE v.mid = s.mid AND v.visit_no = s.visit_no AND v.page_id = 'good_detail'
                   AND v.page_item = s.item AND v.rn > s.rn) AS clicked
  FROM shown s WHERE s.item IS NOT NULL AND s.item_type = 'sku_id')
SELECT display_type, pos_id, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
       count(*) FILTER (WHERE clicked) / count(*) AS click_rate
FROM flagged GROUP BY display_type, pos_id
