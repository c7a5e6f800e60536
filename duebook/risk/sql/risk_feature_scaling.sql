WITH summaries AS (
    SELECT feature, count(*) FILTER (value IS NULL) AS null_count, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value, CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS std_value
    FROM (SELECT *, coalesce(value, 0) AS x FROM feature_values WHERE update_id IS NULL)
    GROUP BY feature
)
SELECT *, CASE WHEN min_value = max_value THEN 1 ELSE std_value END AS divisor FROM summaries
