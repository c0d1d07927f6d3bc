WITH selected AS (
    SELECT *, TRY_CAST(atributos AS JSON) AS flags FROM (${record_sectors}) WHERE sector IS NOT NULL
)
SELECT registro_id, uid AS variable_uid, codigo_ipcc,
       coalesce(nullif(name[1:500], ''), '[sin nombre] uid=' || coalesce(uid, 'None')) AS nombre_completo,
       medida, gas_codigo, parametro, unidad, sector,
       if(json_exists(flags, '/is_calculated'), CAST(flags ->> '/is_calculated' AS BOOLEAN), false) AS es_calculada,
       if(json_exists(flags, '/is_editable'), CAST(flags ->> '/is_editable' AS BOOLEAN), true) AS es_editable,
       if(json_exists(flags, '/nke_allowed'), CAST(flags ->> '/nke_allowed' AS BOOLEAN), true) AS nke_permitido,
       node_uid, '1.30.4' AS metadata_ver, medida_fallback
FROM selected JOIN (${catalog_parse_names}) USING (registro_id)
