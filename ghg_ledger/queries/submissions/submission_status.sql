WITH latest AS (
    SELECT json_id, log_id, if(resultado = 'error', detalle, NULL) AS errors,
           if(resultado = 'error', 'con_errores', if(etapa = 'fix_cli', 'validado_cli', 'importado_etf')) AS state
    FROM log_etapas
    WHERE etapa IN ('fix_cli', 'import_etf') AND resultado IN ('ok', 'warning', 'error')
    QUALIFY row_number() OVER (PARTITION BY json_id ORDER BY ejecutado_en DESC NULLS LAST, log_id DESC) = 1
)
SELECT json_id, estado AS estado_anterior, coalesce(state, estado) AS estado,
       if(log_id IS NULL, errores_cli, errors) AS errores_cli, log_id
FROM json_generados LEFT JOIN latest USING (json_id)
