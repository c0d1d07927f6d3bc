WITH updates AS (
    SELECT variable_etf_id, anho, valor_tipo, valor_numerico, CAST(NULL AS INTEGER) AS valor_nk,
           CAST(NULL AS VARCHAR) AS valor_dropdown, CAST(NULL AS VARCHAR) AS descripcion, 'etl_afolu' AS origen
    FROM (${afolu_submission_build}) JOIN dim_variables_etf USING (variable_uid)
)
SELECT * EXCLUDE (version_id) FROM (${upserted_values}) SEMI JOIN (${active_version}) USING (version_id)
