SELECT variable_uid, registro_id, archivo, sector, count(*) OVER (PARTITION BY variable_uid) AS apariciones
FROM (${record_sectors})
JOIN (${catalog_normalize_uids}) USING (registro_id)
ANTI JOIN dim_variables_etf USING (variable_uid)
WHERE sector IS NOT NULL AND uid_valido
QUALIFY registro_id = min(registro_id) OVER (PARTITION BY variable_uid)
