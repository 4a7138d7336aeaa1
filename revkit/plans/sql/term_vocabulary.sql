WITH {reviews_cte}, {complete_cte}, {training_cte}
SELECT "index", term, term_freq, doc_freq FROM vocab
