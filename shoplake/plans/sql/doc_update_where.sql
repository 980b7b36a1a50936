SELECT doc_id, CASE WHEN name = '红海' THEN '赤色海湾' ELSE name END AS name, score, actor_list FROM movie_docs
