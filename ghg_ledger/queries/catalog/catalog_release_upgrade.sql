WITH incoming AS (
    SELECT registro_id, canonical AS variable_uid,
           struct_pack(codigo_ipcc, nombre_completo, medida, gas_codigo, parametro, unidad, sector, es_calculada,
                       es_editable, nke_permitido, node_uid := canonical_node) AS described
    FROM (${checked_variables})
    WHERE canonical IS NOT NULL
    QUALIFY registro_id = min(registro_id) OVER (PARTITION BY canonical)
), stored AS (
    SELECT variable_etf_id, variable_uid, metadata_ver,
           struct_pack(codigo_ipcc, nombre_completo, medida, gas_codigo, parametro, unidad, sector, es_calculada,
                       es_editable, nke_permitido, node_uid) AS described,
           (SELECT count(*) FROM fact_valores_etf f WHERE f.variable_etf_id = v.variable_etf_id) AS valores
    FROM dim_variables_etf v
)
SELECT variable_uid,
       coalesce(s.variable_etf_id, (SELECT coalesce(max(variable_etf_id), 0) FROM stored)
                + row_number() OVER (PARTITION BY s.variable_etf_id IS NULL ORDER BY registro_id)) AS variable_etf_id,
       unnest(coalesce(i.described, s.described)),
       if(registro_id IS NULL, s.metadata_ver, '1.31.0') AS metadata_ver,
       CASE WHEN s.variable_etf_id IS NULL THEN 'added' WHEN registro_id IS NULL THEN 'absent'
            WHEN i.described IS NOT DISTINCT FROM s.described THEN 'confirmed' ELSE 'redefined' END AS cambio,
       coalesce(s.valores, 0) AS valores
FROM stored s FULL JOIN incoming i USING (variable_uid)
