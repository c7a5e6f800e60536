-- The area under the curve follows from the mid-ranks of the defaulted receivables.
WITH ranked AS (
    SELECT ds_setor, sg_uf, vl_inadimplencia = 1 AS defaulted, score > 0.5 AS flagged,
        rank() OVER (PARTITION BY ds_setor, sg_uf ORDER BY score)
            + (count(*) OVER (PARTITION BY ds_setor, sg_uf, score) - 1) / 2 AS mid_rank
    FROM scored_portfolio
    WHERE dt_vencimento < DATE '2025-12-31'
), groups AS (
    SELECT ds_setor, sg_uf,
        count(*) FILTER (defaulted AND flagged) AS true_positive,
        count(*) FILTER (NOT defaulted AND flagged) AS false_positive,
        count(*) FILTER (defaulted AND NOT flagged) AS false_negative,
        count(*) FILTER (NOT defaulted AND NOT flagged) AS true_negative,
        count(*) FILTER (defaulted) AS p, count(*) FILTER (NOT defaulted) AS n,
        sum(mid_rank) FILTER (defaulted) AS ranks
    FROM ranked
    GROUP BY ALL
)
SELECT * EXCLUDE (p, n, ranks), (ranks - p * (p + 1) / 2) / nullif(p * n, 0) AS auc FROM groups
