SELECT 1 AS step_no, 'companies' AS step, (SELECT count(*) FROM companies) AS rows_read,
    (SELECT count(*) FROM accepted_companies) AS rows_written, (SELECT count(*) FROM company_rejects) AS rows_rejected
UNION ALL
SELECT 2, 'receivables', (SELECT count(*) FROM receivables), (SELECT count(*) FROM accepted_receivables),
    (SELECT count(*) FROM receivable_rejects)
UNION ALL
SELECT 3, 'macro', (SELECT count(*) FROM macro_responses), (SELECT count(*) FROM load_macro), (
    SELECT count(*) FROM statistics_rows
    WHERE dt_referencia IS NULL AND run_at = (SELECT max(run_at) FROM indicator_runs)
)
