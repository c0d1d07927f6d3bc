SELECT (SELECT max(valor_etf_id) FROM fact_valores_etf) + row_number() OVER (ORDER BY anho, variable_etf_id) AS valor_etf_id,
       (SELECT max(version_id) + 1 FROM dim_versiones) AS version_id,
       variable_etf_id, anho, valor_tipo, valor_numerico, valor_nk, valor_dropdown, descripcion, origen,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS cargado_en
FROM fact_valores_etf SEMI JOIN (${active_version}) USING (version_id)
