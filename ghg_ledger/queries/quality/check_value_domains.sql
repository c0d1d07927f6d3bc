SELECT 'raw_afolu_datos' AS tabla, id AS fila_id, 'anho' AS columna, CAST(anho AS VARCHAR) AS valor
FROM raw_afolu_datos WHERE anho NOT BETWEEN 1990 AND 2100
UNION ALL SELECT 'dim_categorias_ipcc', categoria_id, 'nivel', CAST(nivel AS VARCHAR)
FROM dim_categorias_ipcc WHERE nivel NOT BETWEEN 1 AND 4
UNION ALL SELECT 'dim_variables_etf', variable_etf_id, 'sector', sector
FROM dim_variables_etf WHERE sector NOT IN ('agriculture', 'lulucf', 'energy', 'ippu', 'waste')
UNION ALL SELECT 'fact_valores_etf', valor_etf_id, 'valor_tipo', valor_tipo
FROM fact_valores_etf WHERE valor_tipo NOT IN ('numeric', 'NK', 'dropdown')
UNION ALL SELECT 'json_generados', json_id, 'estado', estado
FROM json_generados WHERE estado NOT IN ('borrador', 'validado_cli', 'importado_etf', 'con_errores')
UNION ALL SELECT 'log_etapas', log_id, 'resultado', resultado
FROM log_etapas WHERE resultado NOT IN ('ok', 'warning', 'error')
