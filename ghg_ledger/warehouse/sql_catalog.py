"""Register the warehouse in the Spark catalog so it can be queried with SQL.

The table directories are the source of truth. The catalog holds external tables that point to their
current snapshots, so a session without a persistent metastore only needs to re-register the warehouse.
"""

from urllib.parse import unquote

from pyspark.sql import SparkSession

from ghg_ledger.schemas import NAMESPACES, Table
from ghg_ledger.sources.folders import Folder
from ghg_ledger.warehouse.folder_tables import (
    FolderTable,
    PartitionValues,
    PartitionedTable,
    parse_partition_values,
)

# SQL equivalents of ghg_ledger.operators.views, keyed by (namespace, name); {db} is the fact table namespace.
VIEWS = {
    ("inventario", "v_emisiones_afolu"): """
        SELECT dato_actividad_id, nombre_version, anho_id, anho, nombre AS departamento, codigo_ipcc,
               nombre_es AS categoria, sector, tipo_dato, valor, unidad, tier, fuente
        FROM {db}.fact_datos_actividad
        JOIN {db}.dim_versiones USING (version_id)
        JOIN {db}.dim_anhos USING (anho)
        JOIN {db}.dim_categorias_ipcc USING (categoria_id)
        LEFT JOIN {db}.dim_departamentos USING (departamento_id)""",
    ("inventario", "v_valores_etf_decodificados"): """
        SELECT valor_etf_id, nombre_version, anho, codigo_ipcc, medida, gas_codigo, unidad, valor_tipo,
               decode(valor_tipo,
                      'numeric', regexp_replace(try_cast(valor_numerico AS string), '[.]?0*$', ''),
                      'NK', significado,
                      'dropdown', valor_dropdown) AS valor_display,
               valor_numerico, origen
        FROM {db}.fact_valores_etf
        JOIN {db}.dim_versiones USING (version_id)
        SEMI JOIN {db}.dim_anhos USING (anho)
        JOIN {db}.dim_variables_etf USING (variable_etf_id)
        LEFT JOIN {db}.ref_nk_codigos ON codigo_nk = valor_nk""",
    ("etf_output", "v_cobertura_inventario"): """
        SELECT nombre_version, sector, min(anho) AS anho_desde, max(anho) AS anho_hasta,
               bigint(array_size(collect_set(anho))) AS anhos_cubiertos,
               count_if(valor_tipo = 'numeric') AS valores_numericos,
               count_if(valor_tipo = 'NK') AS valores_nk, max(cargado_en) AS ultima_carga
        FROM {db}.fact_valores_etf
        JOIN {db}.dim_versiones USING (version_id)
        SEMI JOIN {db}.dim_anhos USING (anho)
        JOIN {db}.dim_variables_etf USING (variable_etf_id)
        GROUP BY ALL""",
}


def _location(folder: Folder) -> str:
    escaped_path = folder.absolute_path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"


class SqlCatalog:
    """Manages the namespaces of the warehouse under ``root``; ``prefix`` avoids name collisions between warehouses."""

    def __init__(self, spark: SparkSession, root: Folder, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    def qualified(self, namespace: str, name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self.prefix}{namespace}.{name}"

    def has_namespace(self, namespace: str) -> bool:
        """Return whether the namespace is registered and points to this warehouse."""
        database = self.prefix + namespace
        if not self.spark.catalog.databaseExists(database):
            return False
        return (
            unquote(self.spark.catalog.getDatabase(database).locationUri)
            == (self.root / namespace).absolute_path
        )

    def add_namespace(self, namespace: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{namespace} {_location(self.root / namespace)}"
        )
        if not self.has_namespace(namespace):
            raise ValueError(
                f"namespace {self.prefix}{namespace} is in use elsewhere; choose another prefix"
            )

    def add_table(
        self, table: Table, storage: FolderTable, last_change_only: bool = False
    ) -> None:
        """Register or refresh a table. Use ``last_change_only`` when the catalog is at most one commit behind."""
        name = self.qualified(table.namespace, table.name)
        location = _location(storage.location().create())
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET {location}")
        elif isinstance(storage, PartitionedTable):
            partition_cols = storage.sliced_by
            ddl = ", ".join(
                [
                    table.ddl,
                    *(
                        f"{column} int"
                        for column in partition_cols
                        if column not in table.columns
                    ),
                ]
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) {location}"
            )
        else:
            options = "OPTIONS (recursiveFileLookup true)"
            self.spark.sql(
                f"CREATE TABLE {name} ({table.ddl}) USING parquet {options} {location}"
            )
        if isinstance(storage, PartitionedTable):
            self._point_partitions(name, storage, last_change_only)

    def forget_table(self, table: Table) -> None:
        """Drop a table from the catalog without deleting its data files."""
        if self.has_namespace(table.namespace):
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self.qualified(table.namespace, table.name)}"
            )

    def _point_partitions(
        self, name: str, storage: PartitionedTable, last_change_only: bool
    ) -> None:
        def format_partition_spec(values: PartitionValues) -> str:
            sql_literals = ("NULL" if value is None else value for value in values)
            return f"PARTITION ({', '.join(map('{}={}'.format, storage.sliced_by, sql_literals))})"

        registered = {
            parse_partition_values(row.partition)
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        current = storage.slices()
        to_update = [{}, *storage.revisions()][-1] if last_change_only else current
        if to_drop := registered - current.keys():
            self.spark.sql(
                f"ALTER TABLE {name} DROP {', '.join(map(format_partition_spec, to_drop))}"
            )
        if to_add := [
            f"{format_partition_spec(values)} {_location(current[values])}"
            for values in current.keys() - registered
        ]:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(to_add)}")
        for values in to_update.keys() & registered:
            self.spark.sql(
                f"ALTER TABLE {name} {format_partition_spec(values)} SET {_location(to_update[values])}"
            )

    def add_view(self, namespace: str, name: str) -> None:
        query = VIEWS[namespace, name].format(db=f"{self.prefix}inventario")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(namespace, name)} AS {query}"
        )

    def objects(self) -> list[tuple[str, str, str]]:
        """Return the namespace, name and type (``table`` or ``view``) of every registered object."""
        catalog_objects = []
        for namespace in filter(self.has_namespace, NAMESPACES):
            views = self._listed("VIEWS", namespace)
            for name in self._listed("TABLES", namespace):
                catalog_objects.append(
                    (namespace, name, "view" if name in views else "table")
                )
        return catalog_objects

    def _listed(self, object_type: str, namespace: str) -> list[str]:
        rows = self.spark.sql(
            f"SHOW {object_type} IN {self.prefix}{namespace}"
        ).collect()
        return [name for _, name, is_temporary in rows if not is_temporary]
