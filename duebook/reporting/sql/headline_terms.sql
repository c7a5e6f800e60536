-- Every occurrence of a trend term.
SELECT * FROM (
    SELECT news_no, ds_setor, dt_publicacao, unnest(regexp_extract_all(lower(tx_titulo), '\pL+')) AS term
    FROM (SELECT *, row_number() OVER () AS news_no FROM load_news)
)
WHERE length(term) >= 3 AND term NOT IN (SELECT entry FROM word_lists WHERE list_name = 'stop')
