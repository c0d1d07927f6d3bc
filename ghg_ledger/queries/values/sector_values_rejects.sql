SELECT doc_id, pos, written AS variable_uid, anho, motivo FROM (${screened_elements}) WHERE motivo IS NOT NULL
