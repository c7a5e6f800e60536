SELECT dt_vencimento, count(*) AS receivables, sum(vl_nominal)::DECIMAL(25, 2) AS volume,
    coalesce(news_count, 0) AS news_count, mean_sentiment, coalesce(mood, 'Neutro') AS ds_humor_mercado
FROM accepted_receivables
LEFT JOIN news_windows ON day = dt_vencimento AND ds_setor IS NULL
GROUP BY ALL
