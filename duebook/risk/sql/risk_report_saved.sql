WITH outcomes AS (
    SELECT vl_inadimplencia AS actual, (score > 0.5)::INTEGER AS predicted FROM scored_portfolio
), classes AS (
    SELECT line, count(*) FILTER (actual = class) AS support,
        count(*) FILTER (actual = class AND predicted = 0) AS predicted_0,
        count(*) FILTER (actual = class AND predicted = 1) AS predicted_1,
        coalesce(avg((actual = predicted)::INTEGER) FILTER (predicted = class), 0) AS p,
        coalesce(avg((actual = predicted)::INTEGER) FILTER (actual = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        coalesce(avg((actual = predicted)::INTEGER), 0) AS accuracy
    FROM (VALUES (0, '0 (Em Dia)'), (1, '1 (Inadimplente)')) AS c (class, line)
    LEFT JOIN outcomes ON true
    GROUP BY line
)
SELECT line, support, predicted_0, predicted_1, p AS precision_score, r AS recall_score, f AS f1_score, accuracy
FROM classes
UNION ALL
SELECT average, sum(support)::BIGINT, sum(predicted_0)::BIGINT, sum(predicted_1)::BIGINT,
    sum(p * weight) / greatest(sum(weight), 1), sum(r * weight) / greatest(sum(weight), 1),
    sum(f * weight) / greatest(sum(weight), 1), max(accuracy)
FROM (SELECT *, unnest(['macro avg', 'weighted avg']) AS average, unnest([1, support]) AS weight FROM classes)
GROUP BY average
