WITH @CHANGES@,
reg AS (SELECT id FROM users WHERE create_date <= DATE '2026-03-15'),
buyers AS (SELECT DISTINCT user_id FROM headers WHERE create_date BETWEEN '2026-03-09' AND '2026-03-15')
SELECT 'paid' AS name, COUNT(*) FILTER (WHERE id IN (SELECT user_id FROM buyers)) AS value FROM reg
UNION ALL
SELECT 'unpaid', COUNT(*) FILTER (WHERE id NOT IN (SELECT user_id FROM buyers WHERE user_id IS NOT NULL)) FROM reg
