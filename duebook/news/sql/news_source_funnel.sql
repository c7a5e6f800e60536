SELECT channel, coalesce(lower(source), '') AS source_name, count(*) AS items,
    count(*) FILTER (verdict = 'no_title') AS no_title,
    count(*) FILTER (verdict = 'not_accepted') AS not_accepted,
    count(*) FILTER (verdict = 'too_old') AS too_old,
    count(*) FILTER (verdict = 'passed') AS passed
FROM screened_items
GROUP BY ALL
