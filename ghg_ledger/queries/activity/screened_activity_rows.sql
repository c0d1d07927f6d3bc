WITH departments AS (
    SELECT lower(strip_accents(trim(nombre, ' '))) AS folded, min(departamento_id) AS departamento_id
    FROM dim_departamentos GROUP BY ALL
), by_itself AS (
    SELECT id, anho, departamento_id, categoria_id, tipo_dato_actividad AS tipo_dato, municipio,
           dato_actividad AS valor, unidad_actividad AS unidad, tier1_2 AS tier, id_lote_carga,
           CASE WHEN coalesce(anho, 0) NOT BETWEEN 1990 AND 2024 THEN 'bad_year'
                WHEN trim(departamento, ' ') != '' AND departamento_id IS NULL THEN 'unknown_department'
                WHEN categoria_id IS NULL THEN 'unknown_category'
                WHEN '' IN (trim(coalesce(tipo_dato_actividad, ''), ' '), trim(coalesce(unidad_actividad, ''), ' '))
                    THEN 'no_type_or_unit' END AS fault
    FROM raw_afolu_datos staged
    LEFT JOIN departments ON folded = lower(strip_accents(trim(departamento, ' ')))
    LEFT JOIN dim_categorias_ipcc category ON category.codigo_ipcc = trim(staged.codigo_ipcc, ' ')
), in_municipality AS (
    SELECT * EXCLUDE (fault), coalesce(fault, if(id < max(id) OVER municipality, 'superseded', NULL)) AS fault
    FROM by_itself
    WINDOW municipality AS (PARTITION BY fault, anho, departamento_id, categoria_id, tipo_dato, municipio)
)
SELECT * EXCLUDE (fault),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT unidad) OVER fact > 1 THEN 'mixed_units'
            WHEN tipo_dato = 'factor_emision' AND count(DISTINCT valor) OVER fact > 1 THEN 'factor_conflict' END AS motivo
FROM in_municipality
WINDOW fact AS (PARTITION BY fault, anho, departamento_id, categoria_id, tipo_dato)
