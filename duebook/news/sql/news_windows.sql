-- The news of the 30 days before each due date, per sector and, with a null sector, for all together.
SELECT day, ds_setor, count(*) AS news_count, count(*) FILTER (vl_sentimento < 0) AS negative_count,
    max(dt_publicacao) AS latest_news_at,
    sum(100 * vl_sentimento)::BIGINT / (100 * count(*)) AS mean_sentiment,
    (round(sum(10000 * vl_sentimento)::BIGINT / count(*)) / 10000)::DECIMAL(5, 4) AS rounded_sentiment,
    sum(vl_sentimento) < -0.15 * count(*) AS negative_news,
    CASE WHEN sum(vl_sentimento) > 0.05 * count(*) THEN 'Otimista'
        WHEN sum(vl_sentimento) < -0.05 * count(*) THEN 'Pessimista' END AS mood
FROM due_days
JOIN load_news ON dt_publicacao BETWEEN (day - 30)::TIMESTAMP AND day::TIMESTAMP
GROUP BY GROUPING SETS ((day, ds_setor), (day))
