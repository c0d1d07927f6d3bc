SELECT *
FROM (SELECT DISTINCT variable_uid, anho, valor_tipo, valor_numerico, valor_nk, valor_dropdown FROM (${elements_to_unify}))
QUALIFY count(*) OVER (PARTITION BY variable_uid, anho) = 1
