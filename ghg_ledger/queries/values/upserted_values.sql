-- fact_valores_etf after the outer relation "updates" is upserted into the active version.
WITH incoming AS (SELECT version_id, updates.* FROM updates, (${active_version}))
SELECT version_id, variable_etf_id, anho, valor_etf_id, valor_tipo, valor_numerico, valor_nk, valor_dropdown,
       descripcion, origen
FROM fact_valores_etf ANTI JOIN incoming USING (version_id, variable_etf_id, anho)
UNION ALL
SELECT version_id, variable_etf_id, anho,
       coalesce(valor_etf_id, (SELECT coalesce(max(valor_etf_id), 0) FROM fact_valores_etf)
                + row_number() OVER (PARTITION BY valor_etf_id IS NULL ORDER BY variable_etf_id, anho)),
       i.valor_tipo, i.valor_numerico, i.valor_nk, i.valor_dropdown, i.descripcion, i.origen
FROM incoming i LEFT JOIN fact_valores_etf USING (version_id, variable_etf_id, anho)
