SELECT * FROM (${screened_elements})
WHERE motivo IS NULL
QUALIFY row_number() OVER (PARTITION BY variable_etf_id, anho ORDER BY doc_id DESC, pos DESC) = 1
