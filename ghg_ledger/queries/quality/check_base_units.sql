WITH types(codigo, kind, base) AS (
    VALUES ('DA_HA', 'dato_actividad', 'ha'), ('DA_CABEZAS', 'dato_actividad', 'cabezas'), ('DA_T', 'dato_actividad', 't'),
           ('FE_CH4', 'factor_emision', 'kg/unidad'), ('EMISION', 'emision', 'kt')
), figures AS (
    SELECT 'raw_afolu_datos' AS tabla, id AS fila_id, tipo_dato_actividad AS tipo_dato, unidad_actividad AS unidad,
           codigo_ipcc AS category
    FROM raw_afolu_datos
    UNION ALL
    SELECT 'fact_datos_actividad', dato_actividad_id, tipo_dato, unidad, CAST(categoria_id AS VARCHAR)
    FROM fact_datos_actividad
), usual AS (
    SELECT tabla, tipo_dato, category, codigo AS usual_code FROM figures JOIN types ON kind = tipo_dato AND base = unidad
    GROUP BY tabla, tipo_dato, category, codigo
    QUALIFY row_number() OVER (PARTITION BY tabla, tipo_dato, category ORDER BY count(*) DESC, codigo) = 1
), kinds AS (
    SELECT kind AS tipo_dato, count(*) AS choices, min(codigo) AS first_code FROM types GROUP BY ALL
)
SELECT tabla, fila_id, tipo_dato, unidad,
       CASE WHEN choices IS NULL THEN 'unknown_type' WHEN unidad IS NULL THEN 'no_unit' ELSE 'wrong_unit' END AS motivo,
       codigo AS codigo_tipo, base AS unidad_base
FROM (FROM figures ANTI JOIN types ON kind = tipo_dato AND base = unidad)
LEFT JOIN kinds USING (tipo_dato)
LEFT JOIN usual USING (tabla, tipo_dato, category)
LEFT JOIN types ON codigo = if(choices = 1, first_code, usual_code)
