-- fragment: price_expr
CASE WHEN regexp_matches(replace(price, '$', ''), '^[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$')
              THEN try_cast(trim(replace(price, '$', '')) AS DOUBLE) END
-- fragment: clean_text_expr
trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(reviewText, '<[^>]+>', ' ', 'g'), '&nbsp;', ' '), '&amp;', '&'), '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')
-- fragment: votes_expr
coalesce(try_cast(regexp_extract(replace(vote, ',', ''), '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\x0B\f\r]*$', 1) AS INTEGER), 0)
-- fragment: reviews_cte
reviews AS (
  SELECT reviewerID AS user_id, asin AS product_id, CAST(overall AS DOUBLE) AS rating,
         {clean_text_expr} AS review_text,
         {votes_expr} AS helpful_votes,
         CAST(unixReviewTime AS BIGINT) AS review_epoch,
         CAST(epoch_ms(unixReviewTime * 1000) AS DATE) AS review_date,
         summary, verified, style, image
  FROM review_records
)
-- fragment: products_cte
products AS (
  SELECT asin AS product_id,
         trim(regexp_replace(replace(replace(replace(regexp_replace(title, '<[^>]+>', ' ', 'g'), '&nbsp;', ' '), '&amp;', '&'), '&quot;', '"'), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS title,
         brand,
         replace(main_cat, '&amp;', '&') AS main_cat,
         {price_expr} AS price,
         regexp_replace(tech1, '<[^>]+>', '', 'g') AS tech1,
         regexp_replace(tech2, '<[^>]+>', '', 'g') AS tech2,
         translate(rank, '[]">', '') AS rank,
         CASE WHEN similar_item IS NOT NULL THEN regexp_extract_all(similar_item, 'B0[0-9A-Z]{8}') END AS similar_item,
         list_transform(description, lambda x: trim(regexp_replace(replace(regexp_replace(x, '<[^>]+>', ' ', 'g'), '&nbsp;', ' '), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')) AS description,
         also_buy, also_view, category, feature, date
  FROM product_records
  WHERE asin IN (SELECT asin FROM review_records)
)
-- fragment: enriched_cte
enriched AS (
  SELECT r.user_id, r.product_id, r.rating, r.helpful_votes, p.brand, p.main_cat, p.price, r.review_epoch, r.review_date
  FROM reviews r JOIN products p ON r.product_id = p.product_id
)
-- fragment: graph_cte
cat AS (SELECT * FROM products WHERE product_id IS NOT NULL),
listed AS (
  SELECT product_id AS id, true AS in_catalog, coalesce(min(title), 'No Title') AS title, min(main_cat) AS main_cat
  FROM cat GROUP BY product_id
),
named AS (SELECT DISTINCT unnest(also_buy) AS id FROM cat),
vertices AS (
  SELECT id, in_catalog, title, main_cat FROM listed
  UNION ALL
  SELECT id, false, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM named
  WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM listed)
),
edges AS (
  SELECT src, dst FROM (SELECT product_id AS src, unnest(also_buy) AS dst FROM cat) WHERE dst IS NOT NULL
)
-- fragment: complete_cte
complete AS (
  SELECT * FROM reviews WHERE product_id IS NOT NULL AND review_text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
)
-- fragment: keyphrase_terms_cte
kp_words AS (
  SELECT product_id, CASE WHEN rating > 3 THEN 'pos' ELSE 'neg' END AS side,
         unnest(string_split(lower(regexp_replace(review_text, '[^a-zA-Z ]', '', 'g')), ' ')) AS word
  FROM complete
),
kp_counts AS (
  SELECT product_id, side, word, count(*) AS freq FROM kp_words
  WHERE length(word) >= 4 AND word NOT IN ({english_stop_words}, {keyphrase_extra_words})
  GROUP BY product_id, side, word
),
kp_terms AS (
  SELECT product_id, side, position, word, freq FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id, side ORDER BY freq DESC, word) AS INTEGER) AS position FROM kp_counts
  ) WHERE position <= 50
),
kp_common AS (
  SELECT p.product_id, p.word, p.position AS pos_position, n.position AS neg_position
  FROM kp_terms p JOIN kp_terms n ON p.product_id = n.product_id AND p.word = n.word AND p.side = 'pos' AND n.side = 'neg'
),
kp_distinct AS (
  SELECT product_id, CASE WHEN side = 'pos' THEN 'pro' ELSE 'con' END AS side, position, word, freq FROM (
    SELECT t.product_id, t.side, t.word, t.freq,
           CAST(row_number() OVER (PARTITION BY t.product_id, t.side ORDER BY t.position) AS INTEGER) AS position
    FROM kp_terms t WHERE NOT EXISTS (SELECT 1 FROM kp_common c WHERE c.product_id = t.product_id AND c.word = t.word)
  ) WHERE position <= 10
)
-- fragment: titles_cte
titles AS (
  SELECT asin AS product_id,
         min(trim(regexp_replace(replace(replace(replace(regexp_replace(title, '<[^>]+>', ' ', 'g'), '&nbsp;', ' '), '&amp;', '&'), '&quot;', '"'), '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')) AS title
  FROM product_records GROUP BY asin
)
-- fragment: training_cte
training AS (
  SELECT user_id, product_id, review_epoch, rating,
         trim(regexp_replace(lower(review_text), '[^a-z ]', ' ', 'g'), ' ') AS text_cleaned,
         CASE WHEN rating > 3 THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN CAST(('0x' || substr(md5('1234:' || concat_ws('|', coalesce(user_id, ''), coalesce(product_id, ''), coalesce(CAST(review_epoch AS VARCHAR), ''))), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
              THEN 'train' ELSE 'test' END AS split
  FROM complete WHERE length(review_text) > 5
),
token_rows AS (
  SELECT row_number() OVER () AS rid, user_id, product_id, review_epoch, rating, label, split,
         list_filter(string_split(text_cleaned, ' '), lambda x: x <> '' AND x NOT IN ({english_stop_words}, {classifier_extra_words})) AS tokens
  FROM training
),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY term_freq DESC, term) - 1 AS INTEGER) AS "index", term, term_freq, doc_freq FROM (
    SELECT term, count(*) AS term_freq, count(DISTINCT rid) AS doc_freq
    FROM (SELECT rid, unnest(tokens) AS term FROM token_rows WHERE split = 'train')
    GROUP BY term HAVING count(DISTINCT rid) >= 10
  ) ORDER BY term_freq DESC, term LIMIT 10000
)
-- fragment: ratings_cte
ratings AS (
  SELECT user_id, product_id, rating, review_epoch FROM reviews
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
),
idx AS (
  SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY freq DESC, id) - 1 AS INTEGER) AS "index", freq
  FROM (SELECT user_id AS id, count(*) AS freq FROM ratings GROUP BY user_id)
  UNION ALL
  SELECT 'product' AS kind, id, CAST(row_number() OVER (ORDER BY freq DESC, id) - 1 AS INTEGER) AS "index", freq
  FROM (SELECT product_id AS id, count(*) AS freq FROM ratings GROUP BY product_id)
),
split AS (
  SELECT r.user_id, r.product_id, u."index" AS user_index, p."index" AS product_index, r.rating,
         CASE WHEN CAST(('0x' || substr(md5('1234:' || concat_ws('|', r.user_id, r.product_id, coalesce(CAST(r.review_epoch AS VARCHAR), ''))), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
              THEN 'train' ELSE 'test' END AS split
  FROM ratings r JOIN idx u ON u.kind = 'user' AND u.id = r.user_id JOIN idx p ON p.kind = 'product' AND p.id = r.product_id
)
-- fragment: history_cte
counted AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY asin ORDER BY updated_at) AS valid_to FROM (
    SELECT *, row_number() OVER (PARTITION BY asin, updated_at ORDER BY update_seq DESC) AS rn FROM catalog_updates
  ) WHERE rn = 1
),
history AS (
  SELECT asin, title, brand, main_cat, price, also_buy, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
         (SELECT min(updated_at) FROM catalog_updates u WHERE u.asin = p.asin) AS valid_to
  FROM product_records p
  UNION ALL
  SELECT asin, title, brand, main_cat, price, also_buy, updated_at, valid_to FROM counted WHERE change = 'upsert'
)
