WITH @MESSAGES@, @PAGE_VIEWS@, scoped_views AS (SELECT * FROM pv), @VISITS@,
details AS (SELECT mid, visit_no, max(rn) AS last_detail FROM in_visit WHERE page_id = 'good_detail' GROUP BY ALL),
searches AS (
  SELECT p.log_offset, p.mid, COALESCE(d.last_detail > v.rn, FALSE) AS opened,
         trim(regexp_replace(lower(p.page_item),
              '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS keyword
  FROM pv p LEFT JOIN in_visit v USING (log_offset) LEFT JOIN details d ON d.mid = v.mid AND d.visit_no = v.visit_no
  WHERE p.page_item_type = 'keyword' AND p.page_item IS NOT NULL),
counts AS (
  SELECT keyword, COUNT(*) AS searches, COUNT(DISTINCT mid) AS devices, COUNT(*) FILTER (WHERE opened) AS opened
  FROM searches GROUP BY keyword),
names AS (
  SELECT regexp_extract_all(regexp_replace(lower(sku_name), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+') AS tokens FROM sku_info),
wanted AS (
  SELECT *, regexp_extract_all(regexp_replace(keyword, '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+') AS tokens FROM counts)
SELECT keyword, searches, devices, opened,
       (SELECT COUNT(*) FROM names n WHERE len(w.tokens) > 0 AND list_has_all(n.tokens, w.tokens)) AS products
FROM wanted w
