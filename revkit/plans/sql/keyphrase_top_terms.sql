WITH {reviews_cte}, {complete_cte}, {keyphrase_terms_cte}
SELECT product_id, side, position, word, freq FROM kp_terms
