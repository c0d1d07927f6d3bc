SELECT version_id, nombre_version, anho_base_desde, anho_base_hasta, version_id = max(version_id) OVER () AS activa,
       dim_versiones.activa AS era_activa, descripcion
FROM dim_versiones
