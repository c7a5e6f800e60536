SELECT * FROM title_scores
WHERE title IN (SELECT title FROM rss_items UNION SELECT title FROM search_items)
