WITH incoming AS (
    SELECT * FROM (${checked_variables}) QUALIFY registro_id = min(registro_id) OVER (PARTITION BY canonical)
), fields AS (
    SELECT s.variable_uid,
           unnest(['sector', 'codigo_ipcc', 'medida', 'gas_codigo', 'parametro', 'unidad']) AS campo,
           unnest([s.sector, s.codigo_ipcc, s.medida, s.gas_codigo, s.parametro, s.unidad]) AS guardado,
           unnest([i.sector, i.codigo_ipcc, i.medida, i.gas_codigo, i.parametro, i.unidad]) AS entrante
    FROM dim_variables_etf s JOIN incoming i ON i.canonical = s.variable_uid
)
SELECT * FROM fields WHERE guardado IS DISTINCT FROM entrante
