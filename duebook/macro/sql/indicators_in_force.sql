-- For every due date of the export or the change feed, the value in force per indicator and place.
SELECT day, nm_indicador, sg_uf, newest.dated AS dt_referencia, newest.value AS vl_indicador
FROM (
    SELECT day, nm_indicador, sg_uf, max({'dated': dt_referencia, 'value': vl_indicador}) AS newest
    FROM due_days
    JOIN load_macro ON dt_referencia <= day
    GROUP BY ALL
)
