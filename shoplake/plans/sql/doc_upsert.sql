WITH idx AS (
  SELECT doc_id, name, score, actor_list FROM doc_edits WHERE op = 'index' AND doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY edit_time DESC, edit_id DESC) = 1)
SELECT * FROM movie_docs WHERE doc_id NOT IN (SELECT doc_id FROM idx)
UNION ALL
SELECT * FROM idx
