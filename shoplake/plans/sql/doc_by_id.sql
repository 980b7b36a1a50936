SELECT * FROM movie_docs WHERE doc_id IN (SELECT doc_id FROM doc_edits WHERE doc_id IS NOT NULL)
