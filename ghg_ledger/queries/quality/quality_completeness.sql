SELECT version_id, anho, sector, count(*) AS valores, count(*) - count(payload) AS nulos,
       100 * nulos / valores AS pct_valores_nulos
FROM (${values_with_payload}) JOIN dim_variables_etf USING (variable_etf_id)
GROUP BY version_id, anho, sector
