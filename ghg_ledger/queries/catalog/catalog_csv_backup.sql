SELECT variable_uid, codigo_ipcc, nombre_completo, medida, gas_codigo, parametro, unidad, sector, es_calculada,
       es_editable, nke_permitido, nullif(node_uid, '') AS node_uid, metadata_ver, medida_fallback
FROM (${valid_variables})
