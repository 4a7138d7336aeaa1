WITH {reviews_cte}, {complete_cte}, {keyphrase_terms_cte}
SELECT product_id, word, pos_position, neg_position FROM kp_common
