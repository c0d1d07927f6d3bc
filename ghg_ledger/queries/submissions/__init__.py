"""Queries that build, merge and validate submission documents."""

from pyspark.sql import DataFrame, SparkSession

from ghg_ledger.operators import submission_checks
from ghg_ledger.operators.bridge import MAPPING_DDL
from ghg_ledger.operators.versions import active_version
from ghg_ledger.plans.activity_load import load_activity_facts
from ghg_ledger.plans.reporting_tables import build_reporting_tables
from ghg_ledger.queries.trial import create_sandbox_warehouse
from ghg_ledger.sources.sector_json import ELEMENT_COLUMNS, VALUE_COLUMNS
from ghg_ledger.sources.tables import create_literal_df, read_table, read_tables
from ghg_ledger.table_names import (
    ACTIVITY,
    AUDIT_LOG,
    CATEGORIES,
    DEPARTMENTS,
    DOCUMENTS,
    STAGED_ACTIVITY,
    STAGED_DOCUMENTS,
    VALUES,
    VARIABLES,
    VERSIONS,
)

# Land categories that report nitrous oxide, as (code, data type, measure, gas).
NITROUS_OXIDE_MAPPING = (
    ("3.C.7", "emision", "Emissions", "N2O"),
    ("3.C.7", "factor_emision", "Implied emission factor", "N2O"),
    ("3.D", "emision", "Emissions", "N2O"),
    ("3.D", "factor_emision", "Implied emission factor", "N2O"),
    ("4.B", "emision", "Indirect emissions", "N2O"),
)


def reporting_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write annual emissions tables by category and gas, with subtotals, and return their cells."""
    return build_reporting_tables(
        create_sandbox_warehouse(
            spark, data_dir, borrowed=[VALUES, VARIABLES, VERSIONS]
        )
    ).cells


def submission_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each generated document against the catalogue and the document's year range."""
    return submission_checks.validate_documents(
        *read_tables(spark, data_dir, DOCUMENTS, VARIABLES)
    )


def submission_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum each generated document and flag changes from the previous one for the same version and sector."""
    return submission_checks.compute_checksums(read_table(spark, data_dir, DOCUMENTS))


def submission_value_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values added, removed and changed in each generated document relative to the previous one."""
    return submission_checks.count_value_changes(read_table(spark, data_dir, DOCUMENTS))


def submission_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find generated documents that no longer match the reported values."""
    return submission_checks.reconcile(
        *read_tables(spark, data_dir, DOCUMENTS, VALUES, VARIABLES)
    )
