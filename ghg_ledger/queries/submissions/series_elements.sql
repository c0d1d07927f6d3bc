-- The elements of the whole-series file, in its order.
SELECT row_number() OVER (ORDER BY anho, variable_uid, valor_etf_id) - 1 AS pos, variable_uid, anho, valor_tipo,
       if(valor_tipo = 'numeric', valor_numerico, NULL) AS valor_numerico, if(valor_tipo = 'NK', valor_nk, NULL) AS valor_nk,
       if(valor_tipo = 'dropdown', valor_dropdown, NULL) AS valor_dropdown, fact.descripcion
FROM fact_valores_etf fact JOIN (${active_version}) USING (version_id) JOIN dim_variables_etf USING (variable_etf_id)
WHERE anho BETWEEN greatest(anho_base_desde, 1990) AND least(anho_base_hasta, 2024)
  AND valor_tipo IN ('numeric', 'NK', 'dropdown') AND sector IN ('agriculture', 'lulucf', 'energy', 'ippu', 'waste')
