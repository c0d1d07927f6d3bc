SELECT * FROM (${checked_variables})
WHERE canonical IS NOT NULL
QUALIFY registro_id = min(registro_id) OVER (PARTITION BY variable_uid)
