SELECT st_faixa_risco, count(*) AS receivables, count(*) / (SELECT count(*) FROM portfolio) AS portfolio_share,
    sum(vl_nominal)::DECIMAL(25, 2) AS volume, avg(score) AS mean_score, avg(vl_inadimplencia) AS default_rate
FROM scored_portfolio
GROUP BY st_faixa_risco
