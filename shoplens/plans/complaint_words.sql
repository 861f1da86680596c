-- DuckDB: what complaint_words returns, over the input tables registered as views.
WITH judged AS (
    SELECT DISTINCT ON (review_id) category, recommend_level <= 2 AS bad,
        list_distinct(list_transform(regexp_extract_all(review_text, '\p{L}+'), lambda w: lower(w))) AS words
    FROM reviews JOIN products USING (product_id) WHERE review_text IS NOT NULL AND recommend_level IN (1, 2, 4, 5)),
totals AS (
    SELECT category, count(*) FILTER (bad) AS all_bad, count(*) FILTER (NOT bad) AS all_good
    FROM judged GROUP BY category HAVING all_bad > 0 AND all_good > 0),
counts AS (
    SELECT category, word, count(*) FILTER (bad) AS bad_reviews, count(*) FILTER (NOT bad) AS good_reviews
    FROM (SELECT category, bad, unnest(words) AS word FROM judged) GROUP BY ALL)
SELECT category, word,
    CAST(row_number() OVER (PARTITION BY category ORDER BY bad_reviews * all_good - good_reviews * all_bad DESC, word) AS INTEGER) AS word_rank,
    bad_reviews, good_reviews, bad_reviews / all_bad - good_reviews / all_good AS excess
FROM counts JOIN totals USING (category) WHERE bad_reviews * all_good > good_reviews * all_bad QUALIFY word_rank <= 10
