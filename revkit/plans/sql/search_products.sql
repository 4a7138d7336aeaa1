WITH {reviews_cte}, {complete_cte}, {training_cte},
docs AS (SELECT product_id, sum(len(tokens)) AS length FROM token_rows GROUP BY product_id),
counts AS (SELECT product_id, word, count(*) AS f FROM (SELECT product_id, unnest(tokens) AS word FROM token_rows) GROUP BY ALL),
wanted AS (SELECT DISTINCT term, word FROM (SELECT term, unnest(string_split(regexp_replace(lower(term), '[^a-z]', ' ', 'g'), ' ')) AS word FROM probe_terms)
           WHERE word <> '' AND word NOT IN ({english_stop_words}, {classifier_extra_words})),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
size AS (SELECT count(*) AS n, avg(length) AS mean FROM docs),
scored AS (SELECT term, product_id, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)) AS score
           FROM wanted JOIN counts USING (word) JOIN spread USING (word) JOIN docs USING (product_id), size GROUP BY term, product_id)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY round(score, 9) DESC, product_id) AS position, product_id, score
FROM scored QUALIFY position <= 10
