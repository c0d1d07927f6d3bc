SELECT variable_etf_id, anho, doc_id, valor_tipo, valor_numerico, valor_nk, valor_dropdown FROM (${latest_elements})
