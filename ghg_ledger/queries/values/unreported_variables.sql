WITH reported AS (SELECT version_id, variable_etf_id FROM (${values_with_payload}) WHERE payload IS NOT NULL),
expected AS (
    SELECT version_id, dim_variables_etf.* FROM dim_variables_etf, (${active_version})
    WHERE coalesce(es_editable, true) AND NOT coalesce(es_calculada, false)
)
SELECT variable_etf_id, variable_uid, sector, codigo_ipcc, medida, gas_codigo,
       (SELECT max(r.version_id) FROM reported r
        WHERE r.variable_etf_id = expected.variable_etf_id AND r.version_id < expected.version_id) AS ultima_version_id
FROM expected ANTI JOIN reported USING (version_id, variable_etf_id)
