"""Activity data queries: workbooks, staged rows, facts, time series and related climate data."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import run_concurrently
from ghg_ledger.operators import activity, climate, sketches, splicing
from ghg_ledger.operators.robust_splicing import splice_by_low_rank
from ghg_ledger.operators.versions import active_version, filter_by_version
from ghg_ledger.operators.views import denormalize_activity
from ghg_ledger.plans import activity_load
from ghg_ledger.queries.trial import restore_sandbox_inbox, create_sandbox_warehouse
from ghg_ledger.schemas import ACTIVITY_KEY
from ghg_ledger.sources.tables import read_table, read_tables
from ghg_ledger.table_names import (
    ACTIVITY,
    ACTIVITY_CHANGES,
    CATEGORIES,
    DEPARTMENTS,
    INBOX,
    RAW_SERIES,
    STAGED_ACTIVITY,
    VERSIONS,
)
from ghg_ledger.warehouse import Warehouse

_DIMENSIONS = (VERSIONS, DEPARTMENTS, CATEGORIES)
_DEADLINES = (datetime(2025, 7, 1, tzinfo=UTC), datetime(2025, 10, 1, tzinfo=UTC))


def _create_fact_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return create_sandbox_warehouse(
        spark, data_dir, copied=[ACTIVITY], borrowed=_DIMENSIONS
    )


def _read_active_facts(warehouse: Warehouse) -> DataFrame:
    facts = filter_by_version(warehouse.read(ACTIVITY), warehouse.active_version())
    return facts.select(
        *ACTIVITY_KEY, "dato_actividad_id", "valor", "unidad", "tier", "id_lote_carga"
    )


def activity_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows into the active version, and return its activity facts."""
    warehouse = _create_fact_warehouse(spark, data_dir)
    activity_load.load_activity_facts(
        warehouse, read_table(spark, data_dir, STAGED_ACTIVITY)
    )
    return _read_active_facts(warehouse)


def activity_rows_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that cannot be loaded as facts, with their rejection reasons."""
    staged, *dimensions = read_tables(
        spark, data_dir, STAGED_ACTIVITY, DEPARTMENTS, CATEGORIES
    )
    validated = activity.validate_activity(staged, *dimensions)
    return activity.get_rejected_rows(validated, activity.aggregate_facts(validated))


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lineage of each load batch, from staged rows to facts with that batch id."""
    return activity.summarize_batch_lineage(
        *read_tables(spark, data_dir, STAGED_ACTIVITY, ACTIVITY)
    )


def activity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity facts denormalised with their version, department and category names."""
    return denormalize_activity(*read_tables(spark, data_dir, ACTIVITY, *_DIMENSIONS))


def national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national total per version, year, category, type and unit."""
    return activity.national_totals(read_table(spark, data_dir, ACTIVITY))


def splice_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the interior gaps of each activity series by linear interpolation."""
    return splicing.interpolate(
        splicing.known_points(read_table(spark, data_dir, ACTIVITY))
    )


def splice_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps in each activity series from other departments' peer series, preserving its mean and variance."""
    return splicing.splice_by_variance(
        splicing.known_points(read_table(spark, data_dir, ACTIVITY))
    )


def _read_delivered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_series = read_table(spark, data_dir, RAW_SERIES).withColumnRenamed(
        "id", "dato_actividad_id"
    )
    return splicing.known_points(raw_series.dropna(subset=splicing.PEER_KEY))


def department_series_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps in each department's raw series from departments with correlated annual variation."""
    return splicing.splice_by_variance(_read_delivered_points(spark, data_dir))


def robust_series_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute raw series with a low-rank fit robust to outliers and divergent departments, and flag the outliers."""
    return splice_by_low_rank(
        _read_delivered_points(spark, data_dir),
        read_table(spark, data_dir, DEPARTMENTS),
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and category counts in the staged rows, per year and overall."""
    return sketches.estimate_distinct_coverage(
        read_table(spark, data_dir, STAGED_ACTIVITY)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the staged values per category, type and unit."""
    return sketches.estimate_value_quantiles(
        read_table(spark, data_dir, STAGED_ACTIVITY)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent locations, categories and units in the staged rows."""
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, STAGED_ACTIVITY)
    )
