WITH facts AS (
    SELECT anho, rtrim(codigo_ipcc, '.') AS own_code, gas_codigo, valor_tipo, valor_numerico, etiquetas
    FROM (${values_with_payload})
    JOIN (${active_version}) USING (version_id)
    JOIN dim_variables_etf USING (variable_etf_id)
    LEFT JOIN (${nk_mask_decode}) USING (valor_etf_id)
    WHERE anho BETWEEN anho_base_desde AND anho_base_hasta AND valor_tipo IN ('numeric', 'NK') AND payload IS NOT NULL
      AND medida = 'Emissions' AND unidad = 'kt' AND gas_codigo IS NOT NULL AND sector IS NOT NULL
      AND NOT coalesce(es_calculada, false) AND codigo_ipcc IS NOT NULL
)
SELECT anho, left(own_code, size) AS codigo_ipcc, gas_codigo, count(*) FILTER (valor_tipo = 'numeric') AS valores,
       sum(valor_numerico) FILTER (valor_tipo = 'numeric') AS total_kt,
       if(valores > 0, NULL, trim(array_to_string(
           list_sort(list_distinct(flatten(list(string_split(etiquetas, ','))))), ','), ',')) AS claves
FROM (SELECT *, unnest(range(length(own_code) + 1)) AS size FROM facts)
WHERE substr(own_code || '.', size + 1, 1) = '.'
GROUP BY anho, codigo_ipcc, gas_codigo
