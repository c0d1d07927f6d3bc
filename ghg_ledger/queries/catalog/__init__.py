"""Queries that read, parse, validate, load and profile the catalogue of reportable variables."""

from contextlib import nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.execution import (
    run_concurrently,
    checkpoint_to_shared_dir,
    new_scratch_path,
    repartition_if_small,
)
from ghg_ledger.operators import catalog, catalog_profile
from ghg_ledger.operators.sector_classifier import predict_sectors
from ghg_ledger.plans import catalog_load
from ghg_ledger.queries.trial import restore_sandbox_inbox, create_sandbox_warehouse
from ghg_ledger.sources import catalog_files
from ghg_ledger.sources.csv_files import read_csv, write_csv
from ghg_ledger.sources.tables import create_literal_df, read_table
from ghg_ledger.table_names import (
    ACTIVITY,
    AUDIT_LOG,
    CATALOG_RECORDS,
    VALUES,
    VARIABLES,
)
from ghg_ledger.warehouse import Run


def _read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return restore_sandbox_inbox(spark, data_dir, catalog_files.CATALOG_SUFFIX)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_files.records_from_table(
        read_table(spark, data_dir, CATALOG_RECORDS)
    )


def _read_parsed_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parse_variables(_read_records(spark, data_dir))


def _read_valid_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_valid_variables(_read_parsed_variables(spark, data_dir))


def _with_record_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("orden", "registro_id")


def catalog_release_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each compressed catalogue file with its release, publication date and variable count."""
    return catalog_files.release_info(
        catalog_files.read_catalogs(_read_catalog_files(spark, data_dir))
    )


def catalog_read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the readable catalogue files into one row per record, and report unreadable files."""
    catalogs = catalog_files.read_catalogs(_read_catalog_files(spark, data_dir))
    catalog_load.report_unreadable(create_sandbox_warehouse(spark, data_dir), catalogs)
    return catalog_files.with_boolean_flags(
        catalog_files.records_from_files(catalogs)
    ).drop("orden")


def catalog_parse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's name into category code, measure, gas, parameter and unit."""
    return catalog.parse_names(_read_records(spark, data_dir)).select(
        "registro_id", *catalog.NAME_COLUMNS
    )


def catalog_parse_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of known sectors into unvalidated catalogue rows."""
    return _with_record_id(_read_parsed_variables(spark, data_dir))


def catalog_normalize_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's variable and node UIDs and normalise them to canonical form."""
    return _with_record_id(catalog.normalize_uids(_read_records(spark, data_dir)))


def catalog_screen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record by whether it would be skipped, quarantined, rejected or loaded."""
    return _with_record_id(
        catalog.classify_records(
            _read_records(spark, data_dir), read_table(spark, data_dir, VARIABLES)
        )
    )


def catalog_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count UID integrity issues in the incoming records."""
    return catalog_profile.integrity_report(
        _read_parsed_variables(spark, data_dir), read_table(spark, data_dir, VARIABLES)
    )


def catalog_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load land-sector variables from the catalogue files into a new dimension table, and return it."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    catalog_load.load_land_variables(warehouse, _read_catalog_files(spark, data_dir))
    return warehouse.read(VARIABLES).selectExpr(
        "variable_uid", "* EXCEPT (variable_uid)"
    )


def catalog_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append non-land-sector variables from the catalogue files to the existing dimension table, and return it."""
    warehouse, files = run_concurrently(
        spark,
        lambda: create_sandbox_warehouse(spark, data_dir, copied=[VARIABLES]),
        lambda: _read_catalog_files(spark, data_dir),
    )
    catalog_load.add_other_variables(warehouse, files)
    return warehouse.read(VARIABLES).selectExpr(
        "variable_uid", "* EXCEPT (variable_uid)"
    )


def catalog_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write audit rows for a full and an incremental load of the records, and return them with their counters."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    catalog_load.audit_loads(
        warehouse,
        _read_records(spark, data_dir),
        read_table(spark, data_dir, VARIABLES),
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in catalog_profile.LOAD_COUNTERS),
            "conteo_coincide boolean",
        ]
    )
    audit_log = warehouse.read(AUDIT_LOG).withColumn(
        "counters", F.from_json("detalle", schema)
    )
    return audit_log.select("etapa", "resultado", "counters.*", "mensaje", "detalle")


def catalog_csv_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid incoming variables as spreadsheet-friendly CSV, then read back and return the export."""
    backup = _read_valid_variables(spark, data_dir).drop("orden")
    output_dir = new_scratch_path(spark, "catalog-backup")
    write_csv(backup, output_dir)
    return read_csv(spark, output_dir, backup.schema)


def catalog_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the parsed records per sector and overall."""
    return catalog_profile.parse_profile(_read_parsed_variables(spark, data_dir))


def catalog_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid incoming variables per sector and per gas."""
    return catalog_profile.value_distribution(
        _read_valid_variables(spark, data_dir), ["sector", "gas_codigo"]
    )


def catalog_top_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most frequent measures among the valid incoming variables."""
    return catalog_profile.top_measures(_read_valid_variables(spark, data_dir))


def catalog_coded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first fifteen valid incoming variables with a category code, for manual review."""
    return _with_record_id(
        catalog_profile.sample_coded_variables(_read_valid_variables(spark, data_dir))
    )


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored catalogue per sector."""
    return catalog_profile.sector_summary(read_table(spark, data_dir, VARIABLES))


def key_emission_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the stored emission variables of twelve key land-sector categories for spot checks."""
    return catalog_profile.sample_emission_variables(
        read_table(spark, data_dir, VARIABLES)
    )


def catalog_release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between incoming and stored variable definitions, which an append-only load ignores."""
    return catalog.detect_release_drift(
        _read_parsed_variables(spark, data_dir), read_table(spark, data_dir, VARIABLES)
    )


def catalog_release_upgrade(
    spark: SparkSession, data_dir: str, release: str = "1.31.0"
) -> DataFrame:
    """Upgrade the stored catalogue to a new release in place, and return each variable with its changes."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, copied=[VARIABLES], borrowed=[VALUES], run=Run(release=release)
    )
    changes = catalog_load.upgrade_catalog(
        warehouse, _read_records(spark, data_dir)
    ).changes
    upgraded = warehouse.read(VARIABLES).join(changes, "variable_etf_id")
    return upgraded.selectExpr("variable_uid", "* EXCEPT (variable_uid)")


def variable_sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sector of each named record with a classifier trained on the stored variable names."""
    return _with_record_id(
        predict_sectors(
            read_table(spark, data_dir, VARIABLES), _read_records(spark, data_dir)
        )
    )
