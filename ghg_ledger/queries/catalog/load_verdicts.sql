-- What the full load does with land-sector records, and the incremental load with the others.
SELECT *,
       CASE WHEN canonical IS NULL
              OR incremental AND variable_uid IN (SELECT variable_uid FROM dim_variables_etf)
              OR registro_id > min(registro_id) OVER (PARTITION BY incremental, variable_uid) THEN 'quarantined'
            WHEN incremental AND canonical IN (SELECT variable_uid FROM dim_variables_etf)
              OR registro_id > min(registro_id) OVER (PARTITION BY incremental, canonical) THEN 'rejected'
            ELSE 'loaded' END AS verdict
FROM (SELECT *, sector IN ('energy', 'ippu', 'waste') AS incremental FROM (${checked_variables}))
