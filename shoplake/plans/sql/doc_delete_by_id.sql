SELECT * FROM movie_docs WHERE doc_id NOT IN (SELECT doc_id FROM doc_edits WHERE op = 'delete' AND doc_id IS NOT NULL)
