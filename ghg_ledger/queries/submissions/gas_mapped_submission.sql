WITH covered AS (
    SELECT *, regexp_matches(codigo_ipcc, '^(3\.C\.7|3\.D)(\.|\z)') AND tipo_dato IN ('emision', 'factor_emision') AS direct,
           regexp_matches(codigo_ipcc, '^4\.B(\.|\z)') AND tipo_dato = 'emision' AS indirect
    FROM (${bridge_to_variable})
), wanted AS (
    SELECT codigo_ipcc, anho, tipo_dato, unidad, valor, if(indirect, 'Indirect emissions', medida) AS medida,
           if(direct OR indirect, 'N2O', gas_codigo) AS gas_codigo
    FROM covered
), bridged AS (
    SELECT w.*, count(v.variable_uid) AS candidatos,
           CASE count(v.variable_uid) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS estado,
           if(count(v.variable_uid) = 1, min(v.variable_uid), NULL) AS variable_uid
    FROM wanted w
    LEFT JOIN dim_variables_etf v
           ON v.codigo_ipcc = w.codigo_ipcc AND v.medida = w.medida AND v.gas_codigo IS NOT DISTINCT FROM w.gas_codigo
    GROUP BY ALL
)
SELECT *, if(estado = 'matched' AND count(valor) OVER (PARTITION BY variable_uid, anho) = 1,
             max(valor) OVER (PARTITION BY variable_uid, anho), NULL) AS valor_enviado
FROM bridged
