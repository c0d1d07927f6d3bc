SELECT id, motivo FROM (${screened_activity_rows}) WHERE motivo IS NOT NULL
