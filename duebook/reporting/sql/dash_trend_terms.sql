SELECT ds_setor, term, count(*) AS occurrences, count(DISTINCT news_no) AS headlines,
    (row_number() OVER (PARTITION BY ds_setor ORDER BY count(*) DESC, term))::INTEGER AS term_rank
FROM headline_terms
GROUP BY ds_setor, term
QUALIFY term_rank <= 50
