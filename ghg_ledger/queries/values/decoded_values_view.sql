-- "notation" holds the notation keys: bit flag and label.
WITH notation (valor_nk, label) AS (
    VALUES (8, 'C'), (32, 'NA'), (256, 'NO'), (512, 'NE'), (1024, 'IE'), (2048, 'C'), (131072, 'C')
)
SELECT valor_etf_id, nombre_version, anho, codigo_ipcc, medida, gas_codigo, unidad, valor_tipo,
       CASE valor_tipo WHEN 'numeric' THEN regexp_replace(payload, '\.?0*$$', '')
                       WHEN 'NK' THEN label
                       ELSE payload END AS valor_display,
       valor_numerico, origen
FROM (${values_with_payload})
JOIN dim_versiones USING (version_id)
JOIN dim_variables_etf USING (variable_etf_id)
LEFT JOIN notation USING (valor_nk)
WHERE anho BETWEEN 1990 AND 2024
