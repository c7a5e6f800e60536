SELECT (least(floor(10 * score), 9) / 10)::DECIMAL(2, 1) AS score_from, count(*) AS receivables,
    avg(score) AS mean_score, avg(vl_inadimplencia) AS default_rate,
    avg((score - vl_inadimplencia) ** 2) AS brier_score
FROM scored_portfolio
WHERE dt_vencimento < DATE '2025-12-31'
GROUP BY ALL
