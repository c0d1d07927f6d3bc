SELECT parsed.*, uids.variable_uid AS canonical, uids.node_uid AS canonical_node, node_anulado
FROM (${catalog_parse_variables}) parsed JOIN (${catalog_normalize_uids}) uids USING (registro_id)
