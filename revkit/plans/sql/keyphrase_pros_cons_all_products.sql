WITH {reviews_cte}, {complete_cte}, {keyphrase_terms_cte}, {titles_cte}
SELECT d.product_id, coalesce(t.title, 'Unknown Product') AS title, d.side, d.position, d.word, d.freq
FROM kp_distinct d LEFT JOIN titles t ON d.product_id = t.product_id
