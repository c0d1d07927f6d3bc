SELECT if(incremental, 'ETL_02b_dim_variables_etf_otros_sectores', 'ETL_02_dim_variables_etf') AS etapa,
       if(bool_or(verdict = 'rejected'), 'warning', 'ok') AS resultado,
       count(*) FILTER (verdict = 'loaded') AS total_insertadas,
       count(*) FILTER (verdict = 'quarantined') AS filas_en_cuarentena,
       count(*) FILTER (verdict = 'rejected') AS filas_con_error_insercion,
       count(*) FILTER (medida_fallback) AS filas_con_medida_fallback,
       count(codigo_ipcc) FILTER (verdict != 'quarantined') AS con_codigo_ipcc,
       count(*) FILTER (verdict != 'quarantined' AND node_anulado) AS node_uid_normalizados_a_null,
       total_insertadas = count(*) FILTER (verdict != 'quarantined') AS conteo_coincide,
       format(if(incremental, 'dim_variables_etf ampliada con Energy/IPPU/Waste: {:,} variables cargadas',
                 'dim_variables_etf poblada: {:,} variables AFOLU cargadas'), total_insertadas) AS mensaje
FROM (${load_verdicts})
GROUP BY incremental
