WITH verdicts AS (
    SELECT registro_id, variable_uid,
           CASE WHEN sector IS NULL THEN 'skipped'
                WHEN uid IS NULL THEN 'null_uid'
                WHEN NOT uid_valido THEN 'invalid_uid'
                WHEN uid IN (SELECT variable_uid FROM dim_variables_etf) THEN 'already_loaded'
                WHEN registro_id > min(registro_id) OVER (PARTITION BY sector IS NULL, uid) THEN 'repeat'
                WHEN variable_uid IN (SELECT variable_uid FROM dim_variables_etf)
                  OR registro_id > min(registro_id) OVER (PARTITION BY sector IS NULL, variable_uid) THEN 'rejected'
                ELSE 'loaded' END AS resultado
    FROM (${record_sectors}) JOIN (${catalog_normalize_uids}) USING (registro_id)
)
SELECT registro_id, resultado, resultado NOT IN ('skipped', 'rejected', 'loaded') AS en_cuarentena, variable_uid
FROM verdicts
