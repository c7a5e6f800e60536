WITH checked AS (
    SELECT file_id, vl_nominal,
        failed_rules <> '' OR count(id_boleto) OVER (PARTITION BY file_id, id_boleto) > 1 AS bad
    FROM checked_receivables
    WHERE origin = 'file'
), files AS (
    SELECT file_id,
        CASE WHEN coalesce(any_value(lines), 0) < 2 THEN 'empty'
            WHEN count(bad) = 0 THEN 'missing_columns'
            WHEN bool_or(bad) THEN 'refused'
            ELSE 'loaded' END AS status,
        count(bad) AS records, count(*) FILTER (bad) AS bad_records, sum(vl_nominal) AS volume
    FROM inbox_files
    LEFT JOIN (SELECT file_id, count(*) AS lines FROM csv_lines GROUP BY file_id) USING (file_id)
    LEFT JOIN checked USING (file_id)
    WHERE kind = 'receivables'
    GROUP BY file_id
)
SELECT file_id, status, records, bad_records,
    CASE WHEN status = 'loaded' THEN records ELSE 0 END AS loaded_records,
    (CASE WHEN status = 'loaded' THEN volume ELSE 0 END)::DECIMAL(25, 2) AS loaded_volume
FROM files
