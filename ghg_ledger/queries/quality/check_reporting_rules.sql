SELECT valor_etf_id, 'nk_not_allowed' AS regla, version_id
FROM fact_valores_etf JOIN dim_variables_etf USING (variable_etf_id) WHERE valor_tipo = 'NK' AND NOT nke_permitido
UNION ALL SELECT valor_etf_id, 'not_editable', version_id
FROM fact_valores_etf JOIN dim_variables_etf USING (variable_etf_id) WHERE origen = 'manual' AND NOT es_editable
UNION ALL SELECT valor_etf_id, 'year_outside_version', version_id
FROM fact_valores_etf JOIN dim_versiones USING (version_id) WHERE anho NOT BETWEEN anho_base_desde AND anho_base_hasta
UNION ALL SELECT valor_etf_id, 'stray_payload', version_id
FROM (${values_with_payload})
WHERE list_count([CAST(valor_numerico AS VARCHAR), CAST(valor_nk AS VARCHAR), valor_dropdown]) > list_count([payload])
