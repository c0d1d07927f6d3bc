SELECT * FROM dim_versiones WHERE activa ORDER BY version_id DESC LIMIT 1
