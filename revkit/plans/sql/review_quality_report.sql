WITH c AS (
  SELECT
    count(*) FILTER (WHERE overall IS NULL OR isnan(overall)) AS null_rating,
    count(*) FILTER (WHERE overall IS NOT NULL AND NOT isnan(overall) AND NOT (overall BETWEEN 1.0 AND 5.0)) AS rating_out_of_range,
    count(*) FILTER (WHERE unixReviewTime IS NULL) AS null_time,
    count(*) FILTER (WHERE unixReviewTime IS NOT NULL AND reviewTime IS NOT NULL
                     AND coalesce(CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) <> CAST(epoch_ms(unixReviewTime * 1000) AS DATE), true)) AS time_date_mismatch,
    count(*) FILTER (WHERE reviewText IS NULL) AS null_text,
    count(*) FILTER (WHERE reviewText IS NOT NULL AND regexp_replace(reviewText, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = '') AS blank_text,
    count(*) FILTER (WHERE regexp_matches(reviewText, '(?s)<.*>|&[A-Za-z]+;')) AS html_in_text,
    count(*) FILTER (WHERE vote IS NOT NULL AND NOT regexp_matches(vote, '^[0-9]+$') AND NOT regexp_matches(vote, '^[0-9]{1,3}(,[0-9]{3})+$')) AS bad_vote
  FROM review_records
), rep AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated_row FROM (
    SELECT count(*) AS n FROM review_records
    GROUP BY reviewerID, asin, reviewerName, reviewText, summary, overall, vote, verified, reviewTime, unixReviewTime, style, image)
)
SELECT 'null_rating' AS "check", null_rating AS n_rows FROM c UNION ALL
SELECT 'rating_out_of_range', rating_out_of_range FROM c UNION ALL
SELECT 'null_time', null_time FROM c UNION ALL
SELECT 'time_date_mismatch', time_date_mismatch FROM c UNION ALL
SELECT 'null_text', null_text FROM c UNION ALL
SELECT 'blank_text', blank_text FROM c UNION ALL
SELECT 'html_in_text', html_in_text FROM c UNION ALL
SELECT 'bad_vote', bad_vote FROM c UNION ALL
SELECT 'repeated_row', CAST(repeated_row AS BIGINT) FROM rep
