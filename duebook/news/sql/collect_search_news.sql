SELECT search_id, pos, ds_setor, tx_titulo, vl_sentimento, dt_publicacao, tx_link
FROM screened_items
WHERE channel = 'search' AND verdict = 'passed'
QUALIFY row_number() OVER (PARTITION BY title ORDER BY search_id, pos) = 1
