"""Queries on reported values: source sector documents, views and time series."""

from pyspark.sql import DataFrame, SparkSession

from ghg_ledger.operators import series, views
from ghg_ledger.operators.versions import (
    active_version,
    filter_by_version,
    get_previous_version,
)
from ghg_ledger.queries.trial import create_sandbox_warehouse
from ghg_ledger.schemas import VALUE_KEY
from ghg_ledger.sources.sector_json import VALUE_COLUMNS, parse_documents
from ghg_ledger.sources.tables import read_table, read_tables
from ghg_ledger.table_names import (
    ACTIVITY,
    CATEGORIES,
    STAGED_DOCUMENTS,
    VALUES,
    VARIABLES,
    VERSIONS,
)

_DIMENSIONS = (VERSIONS, VARIABLES)
_STAR_SCHEMA_TABLES = (VALUES, *_DIMENSIONS)
_LOADED_COLUMNS = (*VALUE_KEY, "valor_etf_id", *VALUE_COLUMNS, "descripcion", "origen")


def coverage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years and sectors covered by each inventory version."""
    return views.coverage(*read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES))


def decoded_values_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported value with its version, variable and human-readable payload."""
    return views.decode_values(*read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES))


def nk_mask_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode notation-key bitmasks into labels and report unknown bits."""
    return views.decode_notation_keys(read_table(spark, data_dir, VALUES))


def emission_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum emissions by version, sector, gas and year, with the year-over-year change and the change since 1990."""
    return series.emission_trends(*read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES))


def key_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories that make up 95% of each gas's emissions in the active version's last year."""
    values, versions, variables = read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES)
    return series.rank_key_categories(values, variables, active_version(versions))


def version_recalculation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values added, removed or recalculated in the active version relative to the previous version."""
    values, versions = read_tables(spark, data_dir, VALUES, VERSIONS)
    current = active_version(versions)
    return series.diff_version_values(
        values, get_previous_version(versions, current), current
    )


def version_recalculation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in emission totals from the previous version to the active version."""
    values, versions, variables = read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES)
    current = active_version(versions)
    return series.compare_version_totals(
        values, variables, get_previous_version(versions, current), current
    )


def unreported_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the editable variables with no reported values in the active version."""
    values, versions, variables = read_tables(spark, data_dir, *_STAR_SCHEMA_TABLES)
    return series.unreported_variables(values, variables, active_version(versions))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of consecutive years with no reported value, per variable in the active version."""
    values, versions = read_tables(spark, data_dir, VALUES, VERSIONS)
    return series.reporting_gaps(values, active_version(versions))


def series_trend_extrapolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each numeric series in the active version to the last inventory year using its recent trend."""
    values, versions = read_tables(spark, data_dir, VALUES, VERSIONS)
    return series.extrapolate(values, active_version(versions))


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers within each reported numeric series, such as those caused by unit errors."""
    return series.find_value_outliers(read_table(spark, data_dir, VALUES))
