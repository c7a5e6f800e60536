SELECT * FROM collect_rss_news
UNION ALL
SELECT * EXCLUDE (search_id, pos) FROM collect_search_news
