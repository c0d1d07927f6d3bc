WITH runs AS (
    SELECT *, row_number() OVER backwards AS age, bool_and(resultado = 'error') OVER backwards AS still_failing
    FROM log_etapas
    WHERE resultado IN ('ok', 'warning', 'error')
    WINDOW backwards AS (PARTITION BY etapa, version_id, sector, json_id ORDER BY ejecutado_en DESC NULLS LAST, log_id DESC)
)
SELECT first(log_id ORDER BY age) AS log_id, etapa, version_id, sector, json_id, first(mensaje ORDER BY age) AS mensaje,
       count(*) AS fallos, min(ejecutado_en) AS falla_desde
FROM runs
WHERE still_failing
GROUP BY etapa, version_id, sector, json_id
