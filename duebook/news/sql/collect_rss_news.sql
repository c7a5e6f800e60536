SELECT ds_setor, tx_titulo, vl_sentimento, dt_publicacao, tx_link
FROM screened_items
WHERE channel = 'rss' AND verdict = 'passed'
