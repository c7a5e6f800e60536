WITH cells AS (
    SELECT label, unnest(['POS', 'NEG', 'NEU']) AS predicted FROM (SELECT unnest(['POS', 'NEG', 'NEU']) AS label)
), scored AS (
    SELECT title, label, CASE sign(score) WHEN 1 THEN 'POS' WHEN -1 THEN 'NEG' ELSE 'NEU' END AS predicted
    FROM headline_labels
    JOIN title_scores USING (title)
)
SELECT label, predicted, count(title) AS headlines,
    count(title) / nullif(sum(count(title)) OVER (PARTITION BY label), 0) AS label_share
FROM cells
LEFT JOIN scored USING (label, predicted)
GROUP BY label, predicted
