WITH names AS (
  SELECT DISTINCT doc_id, score, a.name AS actor_name
  FROM movie_docs, unnest(actor_list) AS t(a) WHERE a.name IS NOT NULL)
SELECT actor_name, COUNT(*) AS docs, AVG(score) AS avg_score FROM names
GROUP BY actor_name ORDER BY avg_score DESC NULLS LAST, actor_name LIMIT 10
