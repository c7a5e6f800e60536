SELECT 1 AS stage_no, 'companies' AS stage, 1 AS attempt, count(*) AS rows_written FROM accepted_companies
UNION ALL SELECT 2, 'receivables', 1, count(*) FROM accepted_receivables
UNION ALL SELECT 3, 'macro', 1, count(*) FROM load_macro
UNION ALL SELECT 4, 'news', 1, count(*) FROM load_news
UNION ALL SELECT 5, 'scores', 2, count(*) FROM risk_score_saved
UNION ALL SELECT 6, 'segments', 2, count(*) FROM segment_assign_saved
UNION ALL SELECT 7, 'report', 2, count(*) FROM report_view
