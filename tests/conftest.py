import uuid

import pytest

from ghg_ledger.session import build_session
from ghg_ledger.warehouse import Warehouse
from tests.support import connect_duckdb, get_sample_extract_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many short queries, which the JVM's optimising compiler would only slow down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "sql"),
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Asuncion",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_extract_path("sf0.01")


@pytest.fixture
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse with isolated namespaces."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}_"
    )
