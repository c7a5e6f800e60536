-- The word-list score of every collected or annotated title.
WITH titles AS (
    SELECT title FROM rss_items UNION SELECT title FROM search_items UNION SELECT title FROM headline_labels
), words AS (
    SELECT title, unnest(regexp_extract_all(lower(title), '\pL+') || [NULL]) AS word FROM titles WHERE title <> ''
), counts AS (
    SELECT title,
        count(*) FILTER (word IN (SELECT entry FROM word_lists WHERE list_name = 'positive'))::INTEGER
            AS positive_words,
        count(*) FILTER (word IN (SELECT entry FROM word_lists WHERE list_name = 'negative'))::INTEGER
            AS negative_words
    FROM words
    GROUP BY title
)
SELECT *, (CASE WHEN length(title) < 5 OR positive_words + negative_words = 0 THEN 0
    ELSE round(10000 * (positive_words - negative_words) / (positive_words + negative_words)) / 10000
    END)::DECIMAL(5, 4) AS score
FROM counts
