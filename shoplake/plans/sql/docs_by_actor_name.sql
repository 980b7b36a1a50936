SELECT doc_id, name, score FROM movie_docs
WHERE len(list_filter(actor_list, lambda a: a.name = 'Peca Tayano')) > 0
