SELECT DISTINCT dt_vencimento AS day FROM checked_receivables WHERE failed_rules = ''
