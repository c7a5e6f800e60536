SELECT dt_publicacao, ds_setor, tx_titulo, vl_sentimento FROM load_news
