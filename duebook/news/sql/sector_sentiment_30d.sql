SELECT id_boleto, p.ds_setor, coalesce(news_count, 0) AS news_count, coalesce(negative_count, 0) AS negative_count,
    latest_news_at, coalesce(rounded_sentiment, 0)::DECIMAL(5, 4) AS vl_sentimento_setor
FROM portfolio p
LEFT JOIN news_windows w ON w.day = p.dt_vencimento AND w.ds_setor = p.ds_setor
