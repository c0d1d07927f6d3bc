SELECT etapa, CAST(make_timestamp(epoch_us(ejecutado_en)) AS DATE) AS dia, count(*) AS ejecuciones,
       count(*) FILTER (resultado = 'warning') AS avisos, count(*) FILTER (resultado = 'error') AS errores,
       CAST(sum(coalesce(duracion_ms, 0)) AS BIGINT) AS duracion_total_ms
FROM log_etapas
WHERE ejecutado_en IS NOT NULL
GROUP BY ALL
