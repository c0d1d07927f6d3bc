SELECT version_id, sector, codigo_ipcc, gas_codigo, anho, valor_numerico
FROM fact_valores_etf JOIN dim_variables_etf USING (variable_etf_id)
WHERE valor_tipo = 'numeric' AND valor_numerico IS NOT NULL AND anho BETWEEN 1990 AND 2024 AND medida = 'Emissions'
  AND unidad = 'kt' AND gas_codigo IS NOT NULL AND sector IS NOT NULL AND NOT coalesce(es_calculada, false)
