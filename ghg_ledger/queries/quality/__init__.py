"""Constraint checks and data quality scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ghg_ledger.operators import constraints, quality
from ghg_ledger.operators.activity import REQUIRED_STAGING_COLUMNS
from ghg_ledger.plans.data_types import (
    USUAL_DATA_TYPES,
    DataType,
    check_units,
    set_data_types,
)
from ghg_ledger.plans.quality import upsert_scores
from ghg_ledger.queries.trial import create_sandbox_warehouse
from ghg_ledger.schemas import ACTIVITY_KEY
from ghg_ledger.sources.tables import read_table, read_tables
from ghg_ledger.table_names import (
    ACTIVITY,
    AUDIT_LOG,
    CATEGORIES,
    CONTROLS,
    DEPARTMENTS,
    DOCUMENTS,
    STAGED_ACTIVITY,
    VALUES,
    VARIABLES,
    VERSIONS,
    YEARS,
)


def _write_and_read_scores(
    spark: SparkSession, data_dir: str, scores: DataFrame
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir)
    upsert_scores(warehouse, scores)
    return warehouse.read(CONTROLS).select(*quality.SCORE_COLUMNS)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged activity rows with missing values in columns required by the fact table."""
    missing = constraints.find_missing_values(
        read_table(spark, data_dir, STAGED_ACTIVITY), REQUIRED_STAGING_COLUMNS
    )
    return missing.select("id", "columna", "archivo_origen")


def check_reporting_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported values that violate their variable's flags, their version's year range or their declared type."""
    return constraints.find_reporting_rule_violations(
        *read_tables(spark, data_dir, VALUES, VARIABLES, VERSIONS)
    )


def check_base_units(
    spark: SparkSession, data_dir: str, types: Sequence[DataType] = USUAL_DATA_TYPES
) -> DataFrame:
    """Return staged and stored activity values that match no data type in ``types``, with the expected unit."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, borrowed=[STAGED_ACTIVITY, ACTIVITY]
    )
    set_data_types(warehouse, types)
    return check_units(warehouse)


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of empty reported values per version, year and sector."""
    return quality.completeness(*read_tables(spark, data_dir, VALUES, VARIABLES))


def quality_area_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sum of department areas, in hectares, with the national value."""
    return quality.area_consistency(read_table(spark, data_dir, ACTIVITY))


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    thresholds: Mapping[str, float] = quality.THRESHOLDS,
) -> DataFrame:
    """Score completeness and consistency against ``thresholds``, and return the stored results."""
    tables = read_tables(spark, data_dir, VALUES, VARIABLES, ACTIVITY, CATEGORIES)
    scores = quality.score_completeness_and_consistency(*tables, thresholds)
    return _write_and_read_scores(spark, data_dir, scores).drop(*quality.SCORE_COUNTS)


def quality_accuracy_timeliness(
    spark: SparkSession,
    data_dir: str,
    thresholds: Mapping[str, float] = quality.THRESHOLDS,
) -> DataFrame:
    """Score the rates of outliers and of values loaded after a build, and return the stored results."""
    tables = read_tables(
        spark, data_dir, VALUES, VARIABLES, ACTIVITY, VERSIONS, AUDIT_LOG
    )
    return _write_and_read_scores(
        spark, data_dir, quality.score_accuracy_and_timeliness(*tables, thresholds)
    )
