WITH texts AS (
    SELECT DISTINCT search_id, pos, fetched_at, lower(trim(date_text, ' ')) AS t FROM search_items
), parsed AS (
    SELECT search_id, pos,
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
            WHEN regexp_full_match(t, '\d\d/\d\d/\d{4}') THEN try_strptime(t, '%d/%m/%Y')
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dt\d\d:\d\d:\d\dz?') THEN try_strptime(t[:19], '%Y-%m-%dt%H:%M:%S')
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dt\d\d:\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d')
                THEN try_strptime(t[:19], '%Y-%m-%dt%H:%M:%S')
                    - to_minutes((t[20] || '1')::INTEGER * (60 * t[21:22]::INTEGER + t[24:25]::INTEGER))
        END AS absolute,
        CASE WHEN regexp_full_match(t, '\d{1,4} minutes? ago|há \d{1,4} minutos?') THEN fetched_at - to_minutes(n)
            WHEN regexp_full_match(t, '\d{1,4} hours? ago|há \d{1,4} horas?') THEN fetched_at - to_hours(n)
            WHEN regexp_full_match(t, '\d{1,4} days? ago|há \d{1,4} dias?') THEN fetched_at - to_days(n)
            WHEN regexp_full_match(t, '\d{1,4} weeks? ago|há \d{1,4} semanas?') THEN fetched_at - to_weeks(n)
            WHEN regexp_full_match(t, '\d{1,4} months? ago|há \d{1,4} (mês|meses)') THEN fetched_at - to_months(n)
        END AS relative
    FROM (SELECT *, try_cast(regexp_extract(t, '\d+') AS INTEGER) AS n FROM texts)
)
SELECT search_id, pos,
    CASE WHEN absolute IS NOT NULL THEN 'absolute' WHEN relative IS NOT NULL THEN 'relative' ELSE 'unknown' END
        AS date_kind,
    coalesce(absolute, relative) AS published_at
FROM parsed
