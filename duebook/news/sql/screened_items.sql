-- Feed items and search hits with their publication time and the first filter that drops them.
WITH feeds AS (
    SELECT *, CASE WHEN regexp_full_match(lower(pub_date),
            '(mon|tue|wed|thu|fri|sat|sun), \d\d [a-z]{3} \d{4} \d\d:\d\d:\d\d (gmt|[+-]([01]\d|2[0-3])[0-5]\d)')
        THEN replace(lower(pub_date), 'gmt', '+0000') END AS t
    FROM rss_items
), items AS (
    SELECT 'rss' AS channel, NULL AS search_id, NULL AS pos, sector, fetched_at, title, link, source,
        title AS outlet_hint,
        coalesce(try_strptime(t[6:25], '%d %b %Y %H:%M:%S')
            - to_minutes((t[27] || '1')::INTEGER * (60 * t[28:29]::INTEGER + t[30:31]::INTEGER)), fetched_at)
            AS dt_publicacao
    FROM feeds
    UNION ALL
    SELECT 'search', search_id, pos, sector, fetched_at, title, url, source, url,
        coalesce(published_at, fetched_at - to_days((1 + length(title) % 180)::INTEGER))
    FROM search_items
    JOIN search_dates USING (search_id, pos)
)
SELECT channel, search_id, pos, fetched_at, title, source, sector AS ds_setor, title[:390] AS tx_titulo,
    score::DECIMAL(5, 2) AS vl_sentimento, dt_publicacao, link[:1990] AS tx_link,
    CASE WHEN coalesce(title, '') = '' THEN 'no_title'
        WHEN NOT EXISTS (SELECT 1 FROM word_lists WHERE list_name = 'source'
            AND (contains(lower(source), entry) OR contains(lower(outlet_hint), entry))) THEN 'not_accepted'
        WHEN dt_publicacao < TIMESTAMP '2024-01-01' THEN 'too_old'
        ELSE 'passed' END AS verdict
FROM items
LEFT JOIN title_scores USING (title)
