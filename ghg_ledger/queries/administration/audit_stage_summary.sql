WITH runs AS (SELECT *, TRY_CAST(detalle AS JSON) AS detail FROM log_etapas)
SELECT etapa, strftime(make_timestamp(epoch_us(ejecutado_en)), '%Y-%m') AS mes, count(*) AS ejecuciones,
       count(*) FILTER (resultado = 'warning') AS avisos, count(*) FILTER (resultado = 'error') AS errores,
       avg(duracion_ms) AS duracion_media_ms, max(duracion_ms) AS duracion_max_ms,
       CAST(sum(if(json_type(detail, '/total_insertadas') LIKE '%BIGINT',
                   TRY_CAST(detail ->> '/total_insertadas' AS BIGINT), 0)) AS BIGINT) AS insertadas,
       CAST(sum(if(json_type(detail, '/filas_en_cuarentena') LIKE '%BIGINT',
                   TRY_CAST(detail ->> '/filas_en_cuarentena' AS BIGINT), 0)) AS BIGINT) AS en_cuarentena
FROM runs
GROUP BY ALL
