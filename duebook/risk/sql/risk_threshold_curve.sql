WITH due AS (
    SELECT score, vl_inadimplencia AS target, count(*) AS n, sum(vl_nominal) AS volume
    FROM scored_portfolio
    WHERE dt_vencimento < DATE '2025-12-31'
    GROUP BY ALL
)
SELECT cutoff, sum(n * target)::BIGINT AS true_positive, sum(n * (1 - target))::BIGINT AS false_positive,
    sum(volume)::DECIMAL(25, 2) AS flagged_volume,
    true_positive / (SELECT sum(n) FROM due WHERE target = 1) AS recall_score,
    false_positive / (SELECT sum(n) FROM due WHERE target = 0) AS false_alarm_rate,
    true_positive / sum(n) AS precision_score
FROM (SELECT DISTINCT score AS cutoff FROM due)
JOIN due ON score >= cutoff
GROUP BY cutoff
