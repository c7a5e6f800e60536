WITH arrays AS (
    SELECT file_id, sector,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[') THEN json_extract(body, '$[*]') END AS hits
    FROM inbox_files
    WHERE kind = 'search'
), hits AS (
    SELECT file_id, (generate_subscripts(hits, 1) - 1)::INTEGER AS pos, sector, unnest(hits) AS hit
    FROM arrays
    WHERE list_bool_and([json_type(hit) = 'OBJECT' FOR hit IN hits])
)
SELECT file_id, pos, sector, hit ->> 'title' AS title, hit ->> 'url' AS url, hit ->> 'source' AS source,
    hit ->> 'date' AS date_text
FROM hits
