WITH scores AS (
    SELECT date_trunc('month', dt_vencimento)::DATE AS due_month, score FROM scored_portfolio
), baseline AS (
    SELECT score, count(*) OVER (ORDER BY score) AS at_most, count(*) OVER () AS total
    FROM scores WHERE due_month < DATE '2025-07-01'
), edges AS (
    SELECT k, min(score) AS edge FROM range(1, 10) AS tenths(k) JOIN baseline ON 10 * at_most >= k * total GROUP BY k
), levels AS (
    SELECT score AS level, (SELECT count(*) FROM edges WHERE edge < s.score) AS bin,
        (SELECT count(*) FROM baseline b WHERE b.score = s.score) / (SELECT max(total) FROM baseline) AS q
    FROM (SELECT DISTINCT score FROM scores) s
), months AS (
    SELECT due_month, count(*) AS receivables, avg(score) AS mean_score FROM scores GROUP BY ALL
), shares AS (
    SELECT m.due_month, level, bin, q, coalesce(n, 0) / receivables AS p
    FROM months m
    CROSS JOIN levels
    LEFT JOIN (SELECT due_month, score, count(*) AS n FROM scores GROUP BY ALL) c
        ON c.due_month = m.due_month AND c.score = level
), stability AS (
    SELECT due_month, sum((p - q) * ln(p / q)) AS psi
    FROM (SELECT due_month, bin, greatest(sum(p), 0.0001) AS p, greatest(sum(q), 0.0001) AS q
        FROM shares WHERE q IS NOT NULL GROUP BY due_month, bin)
    GROUP BY due_month
), distances AS (
    SELECT due_month, max(abs(gap)) AS ks_distance
    FROM (SELECT due_month, sum(p - q) OVER (PARTITION BY due_month ORDER BY level) AS gap FROM shares)
    GROUP BY due_month
)
SELECT due_month, receivables, mean_score, (SELECT avg(score) FROM baseline) AS baseline_mean_score, psi, ks_distance
FROM months
LEFT JOIN stability USING (due_month)
LEFT JOIN distances USING (due_month)
