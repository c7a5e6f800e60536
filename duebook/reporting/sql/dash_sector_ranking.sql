WITH sectors AS (
    SELECT ds_setor, count(*) AS headlines, count(*) FILTER (vl_sentimento > 0) AS positive_headlines,
        count(*) FILTER (vl_sentimento < 0) AS negative_headlines,
        (round(sum(10000 * vl_sentimento)::BIGINT / count(*)) / 10000)::DECIMAL(5, 4) AS mean_sentiment
    FROM load_news
    GROUP BY ds_setor
)
SELECT *, (rank() OVER (ORDER BY mean_sentiment DESC))::INTEGER AS sentiment_rank FROM sectors
