WITH uids AS (
    SELECT * FROM (SELECT registro_id, uid AS written FROM raw_catalogo), LATERAL (${canonical_uid})
), nodes AS (
    SELECT * FROM (SELECT registro_id, node_uid AS written FROM raw_catalogo), LATERAL (${canonical_uid})
)
SELECT registro_id, uids.canonical IS NOT NULL AS uid_valido, uids.canonical AS variable_uid,
       nodes.canonical AS node_uid, nodes.written IS NOT NULL AND nodes.canonical IS NULL AS node_anulado
FROM uids JOIN nodes USING (registro_id)
