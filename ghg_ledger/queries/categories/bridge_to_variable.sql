WITH wanted AS (
    SELECT codigo_ipcc, anho, tipo_dato, unidad, valor,
           CASE tipo_dato WHEN 'dato_actividad' THEN 'Activity Data' WHEN 'factor_emision' THEN 'Implied emission factor'
                          WHEN 'emision' THEN 'Emissions' END AS medida,
           CASE WHEN tipo_dato IN ('factor_emision', 'emision') THEN if(sector = 'Agricultura', 'CH4', 'CO2') END AS gas_codigo
    FROM (${national_totals})
    SEMI JOIN (${active_version}) USING (version_id)
    JOIN dim_categorias_ipcc USING (categoria_id)
    WHERE anho BETWEEN 1990 AND 2024
)
SELECT w.*, count(v.variable_uid) AS candidatos,
       CASE count(v.variable_uid) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS estado,
       if(count(v.variable_uid) = 1, min(v.variable_uid), NULL) AS variable_uid
FROM wanted w
LEFT JOIN dim_variables_etf v
       ON v.codigo_ipcc = w.codigo_ipcc AND v.medida = w.medida AND v.gas_codigo IS NOT DISTINCT FROM w.gas_codigo
GROUP BY ALL
