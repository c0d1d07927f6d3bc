SELECT registro_id, codigo_ipcc, sector, medida, gas_codigo, unidad, es_editable, variable_uid
FROM (${valid_variables})
WHERE codigo_ipcc IS NOT NULL
ORDER BY registro_id
LIMIT 15
