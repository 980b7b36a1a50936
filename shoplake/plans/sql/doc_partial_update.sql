WITH upd AS (SELECT * FROM doc_edits WHERE op = 'update'),
last_name AS (SELECT doc_id, arg_max(name, (edit_time, edit_id)) AS v FROM upd WHERE name IS NOT NULL GROUP BY doc_id),
last_score AS (SELECT doc_id, arg_max(score, (edit_time, edit_id)) AS v FROM upd WHERE score IS NOT NULL GROUP BY doc_id),
last_actors AS (SELECT doc_id, arg_max(actor_list, (edit_time, edit_id)) AS v FROM upd
                WHERE actor_list IS NOT NULL GROUP BY doc_id)
SELECT d.doc_id, COALESCE(n.v, d.name) AS name, COALESCE(s.v, d.score) AS score,
       COALESCE(a.v, d.actor_list) AS actor_list
FROM movie_docs d LEFT JOIN last_name n USING (doc_id) LEFT JOIN last_score s USING (doc_id)
LEFT JOIN last_actors a USING (doc_id)
