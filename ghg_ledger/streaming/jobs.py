"""Structured Streaming jobs whose results are independent of arrival order and micro-batch boundaries."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ghg_ledger.execution import run_concurrently, once, checkpoint_to_shared_dir
from ghg_ledger.functions.dates import in_inventory_years
from ghg_ledger.functions.names import role_sector
from ghg_ledger.functions.numbers import exact_difference
from ghg_ledger.functions.uids import canonical_uid
from ghg_ledger.operators import sector_values, views
from ghg_ledger.operators.audit import daily_summary
from ghg_ledger.operators.keyed import disable_broadcast
from ghg_ledger.schemas import DECIMAL, VALUE_KEY, fields_to_ddl
from ghg_ledger.session import setting
from ghg_ledger.sources.folders import Folder
from ghg_ledger.sources.sector_json import flatten_values, parse_documents
from ghg_ledger.sources.workbooks import (
    ACTIVITY_SHEET,
    scan_workbooks,
    sheet_rows,
    workbook_status,
)
from ghg_ledger.streaming.sinks import SummaryTable, UpsertTable, get_batch_load_name
from ghg_ledger.warehouse.folder_tables import FolderTable


class StreamJob(ABC):
    """Base class for a resumable streaming job that stores its tables and checkpoint under ``folder``.

    ``columns`` lists the required input columns. ``settings`` holds Spark config overrides for this query only.
    """

    columns: tuple[str, ...]
    output_mode = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the sink tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the sink tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        with setting(self.spark, self.settings):
            return (
                writer.option("checkpointLocation", (self.folder / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, wait for the query to terminate, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class CurrentValuesJob(StreamJob):
    """Maintains the latest reported value per variable and year from a stream of sector documents."""

    columns = ("id", "contenido")

    def __init__(self, spark: SparkSession, folder: str, variables_df: DataFrame):
        super().__init__(spark, folder)
        self.variables = variables_df
        self.values = UpsertTable(
            self.folder / "values",
            f"""variable_etf_id bigint, anho int, doc_id bigint, pos int, valor_tipo string,
                valor_numerico {DECIMAL}, valor_nk int, valor_dropdown string""",
            keys=VALUE_KEY,
            order=["doc_id", "pos"],
        )
        self.rejects = FolderTable(
            self.folder / "rejects",
            "doc_id bigint, pos int, variable_uid string, anho int, motivo string",
        )
        self.unreadable = FolderTable(
            self.folder / "unreadable", "doc_id bigint, contenido string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_documents(batch_df.selectExpr("id AS doc_id", "contenido"))
        # An unparseable document yields a single row with a null position and its raw text.
        documents_df = parsed_df.withColumn(
            "contenido", F.expr("if(legible, NULL, contenido)")
        )
        flattened_df = flatten_values(
            documents_df, "doc_id", "contenido", keep_empty=True
        )
        validated_df = checkpoint_to_shared_dir(
            sector_values.screen_elements(flattened_df, self.variables)
        )
        load_name = get_batch_load_name(batch_id)
        elements_df = validated_df.filter("pos IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.values.upsert(
                batch_id, sector_values.latest_values(elements_df)
            ),
            lambda: self.rejects.append(
                sector_values.rejected_elements(elements_df), load_name
            ),
            lambda: self.unreadable.append(
                validated_df.filter("contenido IS NOT NULL"), load_name
            ),
        )

    def result(self) -> DataFrame:
        return self.values.current().drop("pos")


class WorkbookInboxJob(StreamJob):
    """Stages the activity rows of each incoming workbook exactly once and quarantines invalid rows."""

    columns = ("ruta", "contenido")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sheet_ddl = fields_to_ddl(ACTIVITY_SHEET.fields)
        self.staged = FolderTable(
            self.folder / "staged", f"archivo_origen string, fila int, {sheet_ddl}"
        )
        self.rejects = FolderTable(
            self.folder / "rejects", f"{self.staged.ddl}, motivo string"
        )
        self.workbooks = FolderTable(
            self.folder / "workbooks", "ruta string, legible boolean"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        scan_df = checkpoint_to_shared_dir(scan_workbooks(batch_df, ACTIVITY_SHEET))
        activity_df = sheet_rows(scan_df)
        load_name = get_batch_load_name(batch_id)
        run_concurrently(
            self.spark,
            lambda: self.staged.append(activity_df.filter("motivo IS NULL"), load_name),
            lambda: self.rejects.append(
                activity_df.filter("motivo IS NOT NULL"), load_name
            ),
            lambda: self.workbooks.append(workbook_status(scan_df), load_name),
        )

    def result(self) -> DataFrame:
        """Return each workbook with its staged and rejected row counts."""
        workbooks_df = self.workbooks.read()
        for count_col, table in {
            "aceptadas": self.staged,
            "rechazadas": self.rejects,
        }.items():
            counts_df = (
                table.read()
                .groupBy(F.col("archivo_origen").alias("ruta"))
                .agg(F.count("*").alias(count_col))
            )
            workbooks_df = workbooks_df.join(counts_df, "ruta", "left")
        return workbooks_df.fillna(0)


class NewVariablesJob(StreamJob):
    """Registers variables that are missing from the stored catalogue, deduplicated by canonical UID."""

    columns = ("registro_id", "archivo", "uid", "role_node_uid")
    output_mode = "update"
    # State grows with the catalogue, so keep it on disk in RocksDB and use changelog checkpointing.
    settings: ClassVar[Mapping[str, str]] = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, folder: str, variables_df: DataFrame):
        super().__init__(spark, folder)
        self.variables = variables_df
        self.register = UpsertTable(
            self.folder / "register",
            "variable_uid string, registro_id bigint, archivo string, sector string, apariciones bigint",
            keys=["variable_uid"],
            order=["apariciones"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sector_df = stream_df.withColumn(
            "sector", role_sector(F.col("role_node_uid"))
        ).filter("sector IS NOT NULL")
        normalized_df = sector_df.withColumn(
            "variable_uid", once(canonical_uid(F.col("uid")))
        )
        grouped_by_uid = normalized_df.filter("variable_uid IS NOT NULL").groupBy(
            "variable_uid"
        )
        first_records_df = grouped_by_uid.agg(
            F.min(F.struct("registro_id", "archivo", "sector")).alias("first"),
            F.count("*").alias("apariciones"),
        )
        return first_records_df.select("variable_uid", "first.*", "apariciones")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.register.upsert(
            batch_id,
            batch_df.join(
                self.variables.select("variable_uid"), "variable_uid", "left_anti"
            ),
        )

    def result(self) -> DataFrame:
        return self.register.current()


class ActivityTotalsJob(StreamJob):
    """Maintains totals per year, category, type and unit as corrections replace earlier staged rows.

    Each micro-batch retracts the rows it supersedes and adds their replacements, so only the
    affected rows are re-aggregated.
    """

    # Maximum micro-batch row count for broadcasting its key hashes (8 bytes each).
    _BROADCAST_ROWS = 2_000_000
    _ROW_KEY = (
        "anho",
        "departamento",
        "municipio",
        "codigo_ipcc",
        "tipo_dato_actividad",
    )
    _TOTAL_KEY = ("anho", "codigo_ipcc", "tipo_dato_actividad", "unidad_actividad")
    columns = ("id", *_ROW_KEY, "unidad_actividad", "dato_actividad")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        group_ddl = "anho int, codigo_ipcc string, tipo_dato_actividad string, unidad_actividad string"
        self.rows = UpsertTable(
            self.folder / "rows",
            f"key_hash bigint, id bigint, departamento string, municipio string, {group_ddl}, dato_actividad {DECIMAL}",
            keys=self._ROW_KEY,
            order=["id"],
            sorted_by=["anho", "key_hash"],
        )
        self.totals = SummaryTable(
            self.folder / "totals",
            f"{group_ddl}, filas bigint, con_valor bigint, total {DECIMAL}",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        eligible_df = stream_df.filter(in_inventory_years()).filter(
            """codigo_ipcc IS NOT NULL AND trim(departamento) != ''
               AND tipo_dato_actividad IN ('dato_actividad', 'emision')"""
        )
        return eligible_df.select(
            *self.columns, F.xxhash64(*self._ROW_KEY).alias("key_hash")
        )

    def concerned_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key hash appears in the micro-batch.

        Predicate pushdown limits the scan to Parquet pages matching the batch's years and hash range.
        A broadcast semi join avoids shuffling the stored rows, unless the batch is too large to broadcast.
        """
        row_count, years, min_hash, max_hash = batch_df.agg(
            F.count("*"), F.collect_set("anho"), F.min("key_hash"), F.max("key_hash")
        ).first()
        candidates_df = self.rows.read().filter(
            F.col("anho").isin(years) & F.col("key_hash").between(min_hash, max_hash)
        )
        keys_df = batch_df.select("key_hash").distinct()
        keys_df = (
            F.broadcast(keys_df)
            if row_count <= self._BROADCAST_ROWS
            else disable_broadcast(keys_df)
        )
        return candidates_df.join(keys_df, "key_hash", "left_semi")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stored rows that remain current, or match only by hash collision, are retracted and re-added.
        before_df = checkpoint_to_shared_dir(
            self.rows.latest(self.concerned_rows(batch_df))
        )
        after_df = checkpoint_to_shared_dir(
            self.rows.latest(before_df.unionByName(batch_df))
        )
        # Update the totals first: once the rows are upserted, a replay can no longer see the rows they replaced.
        self.totals.fold(batch_id, self._changes(before_df, after_df), self._add_up)
        self.rows.upsert(batch_id, after_df)

    def _changes(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Return signed deltas for the totals: additions from ``after_df`` and retractions from ``before_df``."""
        value = F.col("dato_actividad")
        zero = F.lit(0).cast(DECIMAL)
        additions_df = after_df.select(
            *self._TOTAL_KEY, F.lit(1).alias("filas"), value.alias("total")
        )
        retractions_df = before_df.select(
            *self._TOTAL_KEY, F.lit(-1), exact_difference(zero, value)
        )
        return additions_df.union(retractions_df).withColumn(
            "con_valor", F.expr("nvl2(total, filas, 0)")
        )

    def _add_up(self, deltas_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(column).alias(column) for column in ("filas", "con_valor", "total")
        ]
        return deltas_df.groupBy(*self._TOTAL_KEY).agg(*sum_exprs).filter("filas > 0")

    def result(self) -> DataFrame:
        return self.totals.read().selectExpr(
            *self._TOTAL_KEY, "filas", "if(con_valor > 0, total, NULL) AS total"
        )


class CoverageJob(StreamJob):
    """Maintains coverage metrics per version and sector as reported values are loaded.

    The join runs in ``foreachBatch`` because a streaming plan can neither pre-aggregate before
    the join nor split skewed keys.
    """

    columns = (
        "valor_etf_id",
        "version_id",
        "variable_etf_id",
        "anho",
        "valor_tipo",
        "cargado_en",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        versions_df: DataFrame,
        variables_df: DataFrame,
    ):
        super().__init__(spark, folder)
        self.versions = versions_df
        self.variables = variables_df
        self.counters = SummaryTable(
            self.folder / "coverage", views.COVERAGE_COUNTERS_DDL
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_df = views.coverage_counters(batch_df, self.versions, self.variables)
        self.counters.fold(
            batch_id,
            partial_df,
            lambda df: views.merge_coverage(df, "nombre_version", "sector"),
        )

    def result(self) -> DataFrame:
        return views.summarize_coverage(self.counters.read())


class DailyAuditJob(StreamJob):
    """Counts stage runs and failures per UTC day from a stream of audit records."""

    columns = ("log_id", "etapa", "resultado", "duracion_ms", "ejecutado_en")
    output_mode = "update"
    # Rows are pre-aggregated before the shuffle and state is one row per stage and day, so a few state stores suffice.
    settings: ClassVar[Mapping[str, str]] = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = UpsertTable(
            self.folder / "days",
            "etapa string, dia date, ejecuciones bigint, avisos bigint, errores bigint, duracion_total_ms bigint",
            keys=["etapa", "dia"],
            order=["ejecuciones"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return daily_summary(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.days.current()
