-- The non-empty lines of the delivered CSV files; line 0 is the header.
SELECT file_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
FROM (
    SELECT file_id,
        [line FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS lines
    FROM inbox_files
    WHERE kind = 'receivables'
)
