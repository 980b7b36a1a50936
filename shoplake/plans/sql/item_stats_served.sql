WITH @CHANGES@, @WIDE@,
matches AS (
  SELECT * FROM wide WHERE create_date = '2026-03-09'
    AND list_contains(regexp_extract_all(regexp_replace(lower(sku_name), '(\p{Han})', ' \1 ', 'g'), '[\p{L}\p{N}]+'), 'red')),
ages AS (
  SELECT user_age, SUM(split_total_amount) AS amount FROM matches WHERE user_age IS NOT NULL
  GROUP BY user_age ORDER BY COUNT(*) DESC, user_age LIMIT 100),
bands AS (
  SELECT COUNT(*) AS n, SUM(amount) FILTER (WHERE user_age < 20) AS young,
         SUM(amount) FILTER (WHERE user_age BETWEEN 20 AND 29) AS middle, SUM(amount) FILTER (WHERE user_age >= 30) AS old
  FROM ages)
SELECT 'gender' AS t, CASE user_gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' ELSE user_gender END AS name,
       CAST(SUM(split_total_amount) AS DECIMAL(38,2)) AS value
FROM matches WHERE user_gender IS NOT NULL GROUP BY user_gender
UNION ALL SELECT 'age', '20岁以下', CAST(COALESCE(young, 0) AS DECIMAL(38,2)) FROM bands WHERE n > 0
UNION ALL SELECT 'age', '20到29岁', CAST(COALESCE(middle, 0) AS DECIMAL(38,2)) FROM bands WHERE n > 0
UNION ALL SELECT 'age', '30岁以上', CAST(COALESCE(old, 0) AS DECIMAL(38,2)) FROM bands WHERE n > 0
