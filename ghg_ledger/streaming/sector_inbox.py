"""Watch a directory for sector files of any size. Only the listing is streamed; each file is then read in parallel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghg_ledger.plans.sector_files import (
    FILE_PATTERN,
    get_latest_files,
    ingest_sector_files,
)
from ghg_ledger.sources.folders import LISTING_SCHEMA, is_hidden, list_files
from ghg_ledger.streaming.folder_source import watch_arrivals
from ghg_ledger.streaming.jobs import StreamJob
from ghg_ledger.streaming.sinks import UpsertTable
from ghg_ledger.warehouse import Warehouse


class SectorFileIngestor(StreamJob):
    """Ingests each sector file from ``inbox`` into the warehouse exactly once and records all skipped files.

    A partially copied file is reported as unreadable and is retried once its size increases.
    """

    columns = ("ruta", "bytes", "modificado_en")

    def __init__(self, warehouse: Warehouse, inbox: str, name: str = "sector-inbox"):
        super().__init__(warehouse.spark, (warehouse.root / f"streams/{name}").path)
        self.warehouse, self.inbox = warehouse, inbox
        self.seen = UpsertTable(
            self.folder / "seen",
            f"{LISTING_SCHEMA}, omitido string, lote long",
            keys=["ruta"],
            order=["lote", "modificado_en", "bytes"],
        )

    def arrivals(self) -> DataFrame:
        """Return the stream of file arrivals to use as this job's input."""
        return watch_arrivals(self.spark, self.inbox, (self.folder / "journal").path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        skip_reason = (
            F.when(F.col("bytes") == 0, "empty")
            .when(is_hidden(F.col("ruta")), "hidden")
            .when(~F.col("ruta").endswith(FILE_PATTERN.lstrip("*")), "ignored")
        )
        return stream_df.withColumn("omitido", skip_reason)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.upsert(batch_id, batch_df.withColumn("lote", F.lit(batch_id)))
        batch_files_df = self.seen.read().filter(
            f"lote = {batch_id} AND omitido IS NULL"
        )
        # A batch may be replayed much later. Skip files modified since then; the source emits them again.
        unchanged_df = list_files(self.spark, self.inbox).join(
            batch_files_df, list(self.columns), "left_semi"
        )
        ingest_sector_files(self.warehouse, self.inbox, unchanged_df)

    def result(self) -> DataFrame:
        """Return the latest record for each file, with its status (``estado``) and, if ingested, a content summary."""
        return (
            self.seen.current()
            .join(get_latest_files(self.warehouse), list(self.columns), "left")
            .selectExpr(
                "ruta",
                "bytes",
                "coalesce(omitido, nvl2(archivo_id, 'staged', 'unreadable')) AS estado",
                *("sector", "anho_desde", "anho_hasta", "metadata_ver", "valores"),
            )
        )
