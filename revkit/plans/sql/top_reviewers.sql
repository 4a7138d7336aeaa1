WITH {reviews_cte},
agg AS (
  SELECT user_id, count(*) AS reviews_count, CAST(sum(helpful_votes) AS BIGINT) AS total_helpful_votes,
         count(rating) AS n_rating, sum(CAST(round(rating * 1000000) AS HUGEINT)) AS rating_micro
  FROM reviews GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY total_helpful_votes DESC, user_id) AS INTEGER) AS position,
       user_id, reviews_count, total_helpful_votes,
       CASE WHEN n_rating > 0 THEN CAST((2 * rating_micro + n_rating * 10000) // (2 * n_rating * 10000) AS DOUBLE) / 100 END AS avg_score
FROM agg ORDER BY total_helpful_votes DESC, user_id LIMIT 100
