SELECT *, vl_probabilidade_inadimplencia AS score FROM portfolio JOIN risk_score_saved USING (id_boleto)
