import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ghg_ledger import cli
from tests.deliveries import build_catalog_file, document, element, record
from tests.support import assert_same_rows, collect_rows, run_equivalent_sql, uid


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_loaded_files_appear_in_coverage_view(tmp_path, capsys):
    inbox = tmp_path / "inbox"
    output = tmp_path / "coverage"
    inbox.mkdir()
    (inbox / "release.json.lzma").write_bytes(
        build_catalog_file(record(uid(1), "waste"))
    )
    (inbox / "waste.json").write_text(
        document(element(uid(1), 1990, 2.5), element(uid(1), 1992, 256, "NK"))
    )
    warehouse_args = [str(tmp_path / "warehouse"), "--prefix", "cli_"]

    cli.main(["create", *warehouse_args])
    assert "v_cobertura_inventario" in capsys.readouterr().out
    cli.main(["extend-catalog", *warehouse_args, str(inbox)])
    cli.main(["load-documents", *warehouse_args, str(inbox), "waste"])
    cli.main(
        [
            "--output",
            str(output),
            "sql",
            *warehouse_args,
            "SELECT * FROM cli_etf_output.v_cobertura_inventario",
        ]
    )
    assert [row[:-1] for row in collect_rows(pq.read_table(output))] == [
        ("1BTR", "waste", 1990, 1992, 2, 1, 1)
    ]


def test_builds_submission_for_new_version_from_csv_export(tmp_path):
    inbox = tmp_path / "inbox"
    categories_path = tmp_path / "tree.parquet"
    output = tmp_path / "built"
    inbox.mkdir()
    (inbox / "release.json.lzma").write_bytes(build_catalog_file(record(uid(1))))
    header = "anho,departamento,codigo_ipcc,tipo_dato_actividad,unidad_actividad,dato_actividad"
    (inbox / "cattle.csv").write_text(
        f"{header}\n2000,Central,3.A,emision,kt,1.5\n2000,ITAPUA,3.A,emision,kt,2\n"
    )
    category = {
        "codigo_ipcc": "3.A",
        "sector": "Agricultura",
        "nivel": 2,
        "nombre_es": "Ganado",
    }
    pq.write_table(pa.Table.from_pylist([category]), categories_path)
    warehouse_args = [str(tmp_path / "warehouse"), "--prefix", "land_"]

    cli.main(["create", *warehouse_args])
    cli.main(["load-catalog", *warehouse_args, str(inbox)])
    cli.main(
        [
            "append",
            *warehouse_args,
            "dim_categorias_ipcc",
            str(categories_path),
            "codigo_ipcc",
        ]
    )
    cli.main(["load-exports", *warehouse_args, str(inbox)])
    (tmp_path / "gases.csv").write_text(
        "codigo_ipcc,tipo_dato,medida,gas_codigo\n3.D,emision,Emissions,N2O\n"
    )
    cli.main(["publish", *warehouse_args, "--mapping", str(tmp_path / "gases.csv")])
    cli.main(["open-version", *warehouse_args, "next"])
    cli.main(["activate-version", *warehouse_args, "5"])
    cli.main(["--output", str(output), "build", *warehouse_args, "sectors"])

    assert collect_rows(pq.read_table(output), "sector", "anho", "valores") == [
        ("afolu", 2000, 1)
    ]
    (submission_file,) = tmp_path.glob("warehouse/submissions/sectors/*/*.json")
    assert json.loads(submission_file.read_text()) == json.loads(
        document(element(uid(1), 2000, 3.5))
    )


def test_unified_submission_uses_corrected_file_in_new_cycle(tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "_release.json.lzma").write_bytes(
        build_catalog_file(record(uid(1), "waste"))
    )
    (inbox / "empty.xlsx").touch()
    warehouse_args = [
        str(tmp_path / "warehouse"),
        "--prefix",
        "cycle_",
        "--release",
        "1.31.0",
    ]

    cli.main(["create", *warehouse_args])
    cli.main(
        [
            "--output",
            str(tmp_path / "files"),
            "reconcile-inbox",
            *warehouse_args,
            str(inbox),
        ]
    )
    assert collect_rows(pq.read_table(tmp_path / "files"), "estado") == [
        ("empty",),
        ("read",),
    ]
    cli.main(["upgrade-catalog", *warehouse_args, str(inbox)])
    cli.main(["open-cycle", *warehouse_args, "2025"])
    for value in (1, 2):
        (inbox / "waste.json").write_text(
            document(element(uid(1), 2025, value), release="1.31.0")
        )
        cli.main(["load-documents", *warehouse_args, str(inbox), "waste"])
    cli.main(["build", *warehouse_args, "unified"])

    (submission_file,) = tmp_path.glob("warehouse/submissions/unified/*/*.json")
    assert json.loads(submission_file.read_text()) == json.loads(
        (inbox / "waste.json").read_text()
    )


def test_builds_series_and_reporting_tables_from_sector_file(tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "release.json.lzma").write_bytes(
        build_catalog_file(record(uid(1), "waste"))
    )
    (inbox / "waste.all.json").write_text(
        document(element(uid(1), 1990, 2.5), element(uid(1), 1992, 256, "NK"))
    )
    warehouse_args = [str(tmp_path / "warehouse"), "--prefix", "series_"]

    cli.main(["create", *warehouse_args])
    cli.main(["rebucket", *warehouse_args, "fact_valores_etf", "2"])
    cli.main(["extend-catalog", *warehouse_args, str(inbox)])
    cli.main(["load-sector-files", *warehouse_args, str(inbox)])
    cli.main(["build-series", *warehouse_args, "--years", "1990", "1995"])
    cli.main(["build-tables", *warehouse_args])
    cli.main(["--output", str(tmp_path / "faults"), "check-units", *warehouse_args])

    (submission_file,) = tmp_path.glob(
        "warehouse/submissions/unified/*/unified_1990-1995.json"
    )
    assert json.loads(submission_file.read_text()) == json.loads(
        (inbox / "waste.all.json").read_text()
    )
    assert (
        len(list(tmp_path.glob("warehouse/reports/reporting_tables/*/anho=*/*.csv")))
        == 2
    )
    assert pq.read_table(tmp_path / "faults").num_rows == 0


def test_verify_exits_without_creating_missing_warehouse(tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        cli.main(["verify", str(tmp_path / "typo")])
    assert not list(tmp_path.iterdir())


def test_verify_fails_all_checks_for_empty_directory(tmp_path):
    cli.main(
        [
            "--output",
            str(tmp_path / "checks"),
            "verify",
            str(tmp_path),
            "--prefix",
            "bare_",
        ]
    )
    assert set(
        collect_rows(pq.read_table(tmp_path / "checks"), "encontrado", "ok")
    ) == {(0, False)}


def test_runs_query_by_name(data_dir, duck, tmp_path):
    cli.main(
        ["--output", str(tmp_path / "summary"), "query", "catalog_summary", data_dir]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "summary"), run_equivalent_sql(duck, "catalog_summary")
    )
