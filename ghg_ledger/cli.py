"""Load, check and report a national greenhouse-gas inventory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ghg_ledger.operators.bridge import MAPPING_DDL
from ghg_ledger.plans import (
    activity_load,
    catalog_load,
    inventory_run,
    setup,
    submissions,
    values_load,
    versions,
)
from ghg_ledger.plans.activity_increments import load_new_activity
from ghg_ledger.plans.data_types import DATA_TYPE_DDL, check_units, set_data_types
from ghg_ledger.plans.inbox import reconcile_inbox
from ghg_ledger.plans.quality import score_warehouse
from ghg_ledger.plans.reporting_tables import build_reporting_tables
from ghg_ledger.plans.rollover import open_cycle
from ghg_ledger.plans.sector_files import load_sector_files
from ghg_ledger.plans.tables import TableNotEmptyError, append_checked
from ghg_ledger.queries import all_queries
from ghg_ledger.schemas import TABLES, WORKING_TABLES
from ghg_ledger.session import build_session
from ghg_ledger.sources.catalog_files import (
    CATALOG_SUFFIX,
    read_catalogs,
    records_from_files,
)
from ghg_ledger.sources.csv_files import read_csv
from ghg_ledger.sources.folders import read_files
from ghg_ledger.sources.workbooks import ACTIVITY_SHEET, CLIMATE_SHEET, WORKBOOK_SUFFIX
from ghg_ledger.streaming.sector_inbox import SectorFileIngestor
from ghg_ledger.table_names import DATA_TYPES, VERSIONS
from ghg_ledger.vocabulary import RELEASE, SECTORS
from ghg_ledger.warehouse import Run, Warehouse

_MAX_DISPLAY_ROWS = 50


def _create_warehouse(warehouse: Warehouse) -> DataFrame:
    """Create the warehouse with its seed data, and list its objects."""
    setup.create_warehouse(warehouse)
    return setup.object_sizes(warehouse)


def _verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Check that the warehouse is complete, contains its seed data and is writable."""
    return setup.verify_warehouse(warehouse).checks


def _run_inventory(
    warehouse: Warehouse, extract: str, stages: Sequence[str]
) -> DataFrame:
    """Run the inventory stages on an extract; rerun with the same --run-name to resume."""
    inventory_run.run_inventory(warehouse, extract, stages)
    return inventory_run.get_run_progress(warehouse).orderBy("orden")


def _load_catalog(warehouse: Warehouse, folder: str, replace: bool) -> None:
    """Load the land-sector variables from a folder of compressed catalogue files."""
    catalog_load.load_land_variables(
        warehouse, read_files(warehouse.spark, folder, f"*{CATALOG_SUFFIX}"), replace
    )


def _extend_catalog(warehouse: Warehouse, folder: str) -> None:
    """Add the energy, industry and waste variables from a folder of compressed catalogue files."""
    catalog_load.add_other_variables(
        warehouse, read_files(warehouse.spark, folder, f"*{CATALOG_SUFFIX}")
    )


def _upgrade_catalog(warehouse: Warehouse, folder: str) -> None:
    """Upgrade the stored catalogue to the given --release from a folder of compressed catalogue files."""
    catalogs = read_catalogs(read_files(warehouse.spark, folder, f"*{CATALOG_SUFFIX}"))
    catalog_load.report_unreadable(warehouse, catalogs)
    catalog_load.upgrade_catalog(warehouse, records_from_files(catalogs))


def _reconcile_inbox(warehouse: Warehouse, folder: str) -> DataFrame:
    """Reconcile an inbox folder, and list the result for each file."""
    return reconcile_inbox(warehouse, read_files(warehouse.spark, folder)).files


def _load_documents(warehouse: Warehouse, folder: str, sector: str) -> None:
    """Load a folder of one sector's JSON documents into the active version."""
    values_load.load_sector_values(
        warehouse, values_load.deliveries_in_folder(warehouse, folder, sector)
    )


def _load_sector_files(warehouse: Warehouse, folder: str) -> None:
    """Load a folder of JSON files of any size, each named <sector>.<anything>.json, into the active version."""
    load_sector_files(warehouse, folder)


def _watch_sector_files(
    warehouse: Warehouse, folder: str, interval: str | None
) -> DataFrame:
    """Ingest the sector files added to a folder since the last run, or poll for new files at an --interval."""
    ingestor = SectorFileIngestor(warehouse, folder)
    ingestor.start(ingestor.arrivals(), interval).awaitTermination()
    return ingestor.result().orderBy("ruta")


def _load_activity(warehouse: Warehouse, parquet: str | None) -> None:
    """Stage new activity rows from a --parquet delivery, and load all pending staged rows."""
    load_new_activity(
        warehouse, warehouse.spark.read.parquet(parquet) if parquet else None
    )


def _load_workbooks(warehouse: Warehouse, folder: str, sheet: str) -> None:
    """Load the activity sheets of a folder of workbooks into the active version, and stage their climate sheets."""
    files_df = read_files(warehouse.spark, folder, f"*{WORKBOOK_SUFFIX}")
    activity_load.stage_sheet(warehouse, files_df, CLIMATE_SHEET)
    activity_load.load_workbooks(
        warehouse, files_df, replace(ACTIVITY_SHEET, name=sheet)
    )


def _load_exports(warehouse: Warehouse, folder: str) -> None:
    """Load a folder of activity sheets exported as CSV into the active version."""
    sheet = replace(ACTIVITY_SHEET, exported=True)
    activity_load.load_workbooks(
        warehouse, read_files(warehouse.spark, folder, f"*{sheet.suffix}"), sheet
    )


def _append_rows(
    warehouse: Warehouse, table: str, parquet: str, order: str
) -> DataFrame:
    """Append Parquet rows to a table, enforcing its constraints, and list the rejected rows."""
    return append_checked(
        warehouse, table, warehouse.spark.read.parquet(parquet), order
    )


def _read_mapping(warehouse: Warehouse, path: str | None) -> DataFrame | None:
    return read_csv(warehouse.spark, path, MAPPING_DDL) if path else None


def _publish(warehouse: Warehouse, mapping: str | None) -> None:
    """Store the land sector's national totals as reported values."""
    values_load.publish_land_values(warehouse, _read_mapping(warehouse, mapping))


def _build_submission(
    warehouse: Warehouse,
    submission: str,
    uid_digits: int | None,
    mapping: str | None,
    all_drafts: bool,
) -> DataFrame:
    """Build, write and record a submission of the active version."""
    draft_digits = submissions.DRAFT_UID_DIGITS if uid_digits is None else uid_digits
    if submission == "sectors":
        result = submissions.build_sector_submissions(warehouse, draft_digits)
    elif submission == "afolu":
        result = submissions.build_land_submission(
            warehouse, draft_digits, _read_mapping(warehouse, mapping)
        )
    else:
        result = submissions.merge_submissions(
            warehouse, uid_digits, current_only=not all_drafts
        )
    metadata_df = result.documents.drop("contenido")
    return metadata_df.orderBy(metadata_df.columns)


def _build_series(warehouse: Warehouse, years: Sequence[int] | None) -> DataFrame:
    """Write and record the active version's reported values for all sectors and years as one file."""
    return submissions.build_series_file(warehouse, years and tuple(years)).documents


def _build_tables(warehouse: Warehouse) -> None:
    """Write the active version's yearly tables of emissions by category and gas."""
    build_reporting_tables(warehouse)


def _check_units(warehouse: Warehouse, types: str | None) -> DataFrame:
    """List the activity values that are not in a base unit of the stored data types, or of new --types."""
    if types:
        set_data_types(
            warehouse, read_csv(warehouse.spark, types, DATA_TYPE_DDL).collect()
        )
    elif warehouse.table(DATA_TYPES).is_new():
        set_data_types(warehouse)
    return check_units(warehouse)


def _rebucket(warehouse: Warehouse, table: str, buckets: int) -> None:
    """Bucket each year of a large table by key, so that corrections rewrite less data."""
    warehouse.rebucket(table, buckets)


def _update_states(warehouse: Warehouse) -> DataFrame:
    """Update the documents' states from the logged validations and uploads, and list the changes."""
    return submissions.update_states(warehouse).filter("estado != estado_anterior")


def _evaluate_quality(warehouse: Warehouse) -> None:
    """Evaluate and record the quality indicators."""
    score_warehouse(warehouse)


def _create_version(warehouse: Warehouse, name: str) -> DataFrame:
    """Create a version initialized with a copy of the active version's reported values."""
    versions.open_version(warehouse, name)
    return warehouse.read(VERSIONS).orderBy("version_id")


def _open_cycle(warehouse: Warehouse, year: int) -> DataFrame:
    """Add an inventory year, and activate a copy of the active version extended to that year."""
    open_cycle(warehouse, year)
    return warehouse.read(VERSIONS).orderBy("version_id")


def _activate_version(warehouse: Warehouse, version_id: int) -> DataFrame:
    """Activate a version and deactivate all others."""
    versions.activate_version(warehouse, version_id)
    return warehouse.read(VERSIONS).orderBy("version_id")


def _run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Query the warehouse's tables and views with Spark SQL."""
    return warehouse.spark.sql(statement)


_MAPPING_OPTION = {
    "--mapping": {
        "help": "CSV of codigo_ipcc, tipo_dato, medida and gas_codigo for the land sector"
    }
}
_BUCKETED_TABLES = [
    name for name, table in (TABLES | WORKING_TABLES).items() if table.bucket_key
]

# Maps each warehouse command to its handler and the arguments the handler takes besides the warehouse.
_COMMANDS: dict[
    str, tuple[Callable[..., DataFrame | None], dict[str, dict[str, Any]]]
] = {
    "create": (_create_warehouse, {}),
    "verify": (_verify_warehouse, {}),
    "run": (
        _run_inventory,
        {
            "extract": {},
            "--stages": {
                "nargs": "+",
                "choices": inventory_run.STAGES,
                "default": inventory_run.STAGES,
            },
        },
    ),
    "load-catalog": (
        _load_catalog,
        {"folder": {}, "--replace": {"action": "store_true"}},
    ),
    "extend-catalog": (_extend_catalog, {"folder": {}}),
    "upgrade-catalog": (_upgrade_catalog, {"folder": {}}),
    "reconcile-inbox": (_reconcile_inbox, {"folder": {}}),
    "load-documents": (_load_documents, {"folder": {}, "sector": {"choices": SECTORS}}),
    "load-sector-files": (_load_sector_files, {"folder": {}}),
    "watch-sector-files": (
        _watch_sector_files,
        {"folder": {}, "--interval": {"help": 'such as "1 minute"'}},
    ),
    "load-activity": (
        _load_activity,
        {"--parquet": {"help": "rows with the columns of raw_afolu_datos"}},
    ),
    "load-workbooks": (
        _load_workbooks,
        {"folder": {}, "--sheet": {"default": ACTIVITY_SHEET.name}},
    ),
    "load-exports": (_load_exports, {"folder": {}}),
    "append": (
        _append_rows,
        {
            "table": {"choices": TABLES},
            "parquet": {},
            "order": {"help": "a unique column"},
        },
    ),
    "publish": (_publish, _MAPPING_OPTION),
    "build": (
        _build_submission,
        {
            "submission": {"choices": ("sectors", "afolu", "unified")},
            "--uid-digits": {
                "type": int,
                "help": "write a document per year and this many leading digits of the uid",
            },
            "--all-drafts": {
                "action": "store_true",
                "help": "unify superseded builds and deliveries too",
            },
            **_MAPPING_OPTION,
        },
    ),
    "build-series": (
        _build_series,
        {"--years": {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}},
    ),
    "build-tables": (_build_tables, {}),
    "check-units": (
        _check_units,
        {"--types": {"help": "CSV of codigo, tipo_dato, unidad_base and descripcion"}},
    ),
    "rebucket": (
        _rebucket,
        {"table": {"choices": _BUCKETED_TABLES}, "buckets": {"type": int}},
    ),
    "update-states": (_update_states, {}),
    "score": (_evaluate_quality, {}),
    "open-version": (_create_version, {"name": {}}),
    "open-cycle": (_open_cycle, {"year": {"type": int}}),
    "activate-version": (_activate_version, {"version_id": {"type": int}}),
    "sql": (_run_sql, {"statement": {}}),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ghg-ledger", description=__doc__)
    parser.add_argument(
        "--output",
        help=f"write the result to this new Parquet folder instead of showing {_MAX_DISPLAY_ROWS} rows",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.add_argument(
            "--run-name", help="names the run, so that it can be resumed"
        )
        subparser.add_argument(
            "--release",
            default=RELEASE,
            help="the catalogue release (default: %(default)s)",
        )
        subparser.add_argument(
            "--prefix", default="", help="put before the namespaces in Spark's catalog"
        )
        for argument, options in arguments.items():
            subparser.add_argument(argument, **options)
    query_parser = subparsers.add_parser(
        "query", help="Run one query on a Parquet extract, which stays unchanged."
    )
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("extract")
    return parser


def _run_warehouse_command(
    spark: SparkSession,
    command: str,
    warehouse: str,
    run_name: str | None,
    release: str,
    prefix: str,
    **arguments: Any,
) -> DataFrame | None:
    run = Run(run_name, release=release) if run_name else Run(release=release)
    target_warehouse = Warehouse(spark, warehouse, run, prefix)
    if command not in ("create", "run"):
        if not target_warehouse.root.exists():
            raise SystemExit(f"there is no warehouse at {warehouse}")
        setup.register_warehouse(target_warehouse)
    handler, _ = _COMMANDS[command]
    try:
        return handler(target_warehouse, **arguments)
    except TableNotEmptyError as error:
        raise SystemExit(f"{error} (--replace gives permission)") from error


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark's master and resources come from ``spark-submit`` or its defaults."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    output = args.pop("output")

    if args["command"] == "query":
        result = all_queries()[args["name"]](spark, args["extract"])
    else:
        result = _run_warehouse_command(spark, **args)

    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
