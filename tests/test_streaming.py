"""Tests that streaming jobs recover from a failure before a batch commit without losing or duplicating rows."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ghg_ledger.sources.folders import Folder
from ghg_ledger.sources.tables import create_literal_df, read_table, read_tables
from ghg_ledger.streaming import jobs
from ghg_ledger.streaming.arrivals import replay_table, watch_folder
from ghg_ledger.streaming.sinks import UpsertTable
from tests.deliveries import document, element, build_sheet_xml, build_workbook
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_rows,
    get_sample_extract_path,
    run_equivalent_sql,
    stop_at,
    create_table_df,
    uid,
)

STREAMS = {
    "stream_sector_values_upsert": (
        jobs.CurrentValuesJob,
        "raw_sector_json",
        "dim_variables_etf",
    ),
    "stream_catalog_first_seen": (
        jobs.NewVariablesJob,
        "raw_catalogo",
        "dim_variables_etf",
    ),
    "stream_activity_totals": (jobs.ActivityTotalsJob, "raw_afolu_datos"),
    "stream_coverage": (
        jobs.CoverageJob,
        "fact_valores_etf",
        "dim_versiones",
        "dim_variables_etf",
    ),
    "stream_audit_daily": (jobs.DailyAuditJob, "log_etapas"),
}


def run_until_uncommitted_batch(job, source, last_batch):
    """Run the job and fail it after `last_batch` is written but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == last_batch:
            raise RuntimeError("stopped")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(source)


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(spark, tmp_path, name):
    data_dir, (job_class, source_table, *static_tables) = (
        get_sample_extract_path("sf0.001"),
        STREAMS[name],
    )
    source = replay_table(
        read_table(spark, data_dir, source_table), str(tmp_path / "arrivals")
    )
    failed_job, restarted_job = (
        job_class(
            spark, str(tmp_path / "job"), *read_tables(spark, data_dir, *static_tables)
        )
        for _ in range(2)
    )
    run_until_uncommitted_batch(failed_job, source, last_batch=1)
    assert_same_rows(
        restarted_job.catch_up(source),
        run_equivalent_sql(connect_duckdb(data_dir), name),
    )


def test_watched_folder_stages_each_workbook_exactly_once(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    content = build_workbook(
        {"Datos_Actividad": build_sheet_xml(["anho"], [2000], [2001], ["s/d"])}
    )
    (folder / "first one.xlsx").write_bytes(content)
    run_until_uncommitted_batch(
        jobs.WorkbookInboxJob(spark, str(tmp_path / "job")),
        watch_folder(spark, str(folder)),
        last_batch=0,
    )

    # The truncated file is synthetic test data.
    for name, data in {
        "second.xlsx": content,
        "cut.xlsx": content[:50],
        "notes.txt": b"x",
    }.items():
        (folder / name).write_bytes(data)
    result_df = jobs.WorkbookInboxJob(spark, str(tmp_path / "job")).catch_up(
        watch_folder(spark, str(folder))
    )
    assert collect_rows(result_df) == [
        ("cut.xlsx", False, 0, 0),
        ("first one.xlsx", True, 2, 1),
        ("second.xlsx", True, 2, 1),
    ]


def test_watched_folder_with_journal_ingests_empty_and_hidden_files_added_later(
    spark, tmp_path
):
    folder = tmp_path / "inbox"
    content = build_workbook({"Datos_Actividad": build_sheet_xml(["anho"], [2000])})
    folder.mkdir()
    for files in (
        {"a.xlsx": content},
        {"_b.xlsx": content, "c.xlsx": content, "empty.xlsx": b""},
    ):
        for name, data in files.items():
            (folder / name).write_bytes(data)
        source = watch_folder(spark, str(folder), journal=str(tmp_path / "journal"))
        actual = collect_rows(
            jobs.WorkbookInboxJob(spark, str(tmp_path / "job")).catch_up(source),
            "ruta",
            "aceptadas",
        )
    assert actual == [("_b.xlsx", 1), ("a.xlsx", 1), ("c.xlsx", 1), ("empty.xlsx", 0)]


def test_late_document_does_not_overwrite_newer_values_and_rejects_are_quarantined(
    spark, tmp_path
):
    job = jobs.CurrentValuesJob(
        spark,
        str(tmp_path),
        create_table_df(spark, "dim_variables_etf", [{"variable_uid": uid(1)}]),
    )
    early_docs = [
        {"id": 9, "contenido": document(element(uid(1), 1990, None))},
        {"id": 8, "contenido": document()},
    ]
    late_docs = [
        {
            "id": 2,
            "contenido": document(
                *[element(uid(1), year, 5) for year in (1990, 1991, 1800)]
            ),
        },
        {"id": 3, "contenido": "{"},
    ]
    for batch_id, documents in enumerate([early_docs, late_docs]):
        job.store(create_table_df(spark, "raw_sector_json", documents), batch_id)
    assert collect_rows(job.result(), "anho", "doc_id", "valor_numerico") == [
        (1990, 9, None),
        (1991, 2, 5),
    ]
    assert collect_rows(job.rejects.read(), "doc_id", "pos", "motivo") == [
        (2, 2, "bad_year")
    ]
    assert collect_rows(job.unreadable.read()) == [(3, "{")]


def test_activity_totals_recover_from_failure_between_table_writes(spark, tmp_path):
    def create_batch_df(row_id, unit, value):
        row = {
            "id": row_id,
            "unidad_actividad": unit,
            "dato_actividad": Decimal(value),
            "tipo_dato_actividad": "emision",
        }
        return job.transform(
            create_table_df(
                spark,
                "raw_afolu_datos",
                [row],
                anho=2000,
                departamento="d",
                codigo_ipcc="3",
            )
        )

    job = jobs.ActivityTotalsJob(spark, str(tmp_path))
    job.store(create_batch_df(5, "t", 1000), 0)
    with stop_at(job.rows, "upsert", 1):
        job.store(create_batch_df(6, "kt", 2), 1)
    job.store(create_batch_df(6, "kt", 2), 1)
    job.store(create_batch_df(7, "kt", 3), 2)
    assert collect_rows(job.result(), "unidad_actividad", "filas", "total") == [
        ("kt", 1, 3)
    ]


def test_small_batch_avoids_shuffle_and_full_scan_of_history(spark, tmp_path):
    job = jobs.ActivityTotalsJob(spark, str(tmp_path))
    rows = [{"anho": 1990 + i % 30, "municipio": str(i)} for i in range(90)]
    history_df = create_table_df(
        spark,
        "raw_afolu_datos",
        rows,
        departamento="d",
        codigo_ipcc="3",
        tipo_dato_actividad="emision",
    )
    job.store(job.transform(history_df), 0)

    affected_df = job.concerned_rows(job.transform(history_df.filter("id = 2")))
    assert collect_rows(affected_df, "id") == [(2,)]
    plan_above_scan, _, scan_plan = get_physical_plan(affected_df).partition("FileScan")
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert "EqualTo(anho,1991)" in scan_plan


def test_compaction_drops_superseded_rows_and_still_detects_replayed_batches(
    spark, tmp_path
):
    ddl = "k int, v int"
    table = UpsertTable(
        Folder(spark, str(tmp_path)), ddl, keys=["k"], order=["v"], compact_every=2
    )
    batches = [[(1, 1), (None, 1)], [(1, 2)], [(None, 3)]]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(batch_id, create_literal_df(spark, batches[batch_id], ddl))
    assert collect_rows(table.read()) == [(None, 1), (None, 3), (1, 2)]
    assert collect_rows(table.current()) == [(None, 3), (1, 2)]
