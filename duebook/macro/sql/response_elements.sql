-- The elements of those responses that are JSON arrays of objects.
WITH arrays AS (
    SELECT * EXCLUDE (body),
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[') THEN json_extract(body, '$[*]') END AS elements
    FROM macro_responses
)
SELECT * EXCLUDE (elements), (generate_subscripts(elements, 1) - 1)::INTEGER AS pos, unnest(elements) AS element
FROM arrays
WHERE list_bool_and([json_type(element) = 'OBJECT' FOR element IN elements])
