SELECT * EXCLUDE (merged) FROM report_rows WHERE merged
