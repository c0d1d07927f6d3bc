"""Check each query that has equivalent SQL against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ghg_ledger.queries import all_queries, has_equivalent_sql
from tests.awkward_extract import write_edge_case_extract
from tests.support import assert_same_rows, connect_duckdb, run_equivalent_sql

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def extract(request, spark, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "sample"
        else write_edge_case_extract(spark, tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def results(request, spark, extract):
    """Submit the selected queries concurrently, since one leaves most cores idle; streaming queries run serially."""

    def run_query(name):
        return QUERIES[name](spark.newSession(), extract).toArrow()

    names = sorted(
        {
            test.callspec.params["name"]
            for test in request.session.items
            if test.module is request.module
        }
    )
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        yield {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                run_query, name
            )
            for name in names
        }


@pytest.mark.parametrize("name", sorted(filter(has_equivalent_sql, QUERIES)))
def test_query_matches_equivalent_sql(extract, results, name):
    with connect_duckdb(extract) as connection:
        expected = run_equivalent_sql(connection, name)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
