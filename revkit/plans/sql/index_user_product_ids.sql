WITH {reviews_cte}, {ratings_cte}
SELECT kind, id, "index", freq FROM idx
