"""Check that chunked reads match whole-file reads. The malformed documents are synthetic."""

import json
import lzma
from random import Random

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from ghg_ledger.queries.catalog import catalog_read_records
from ghg_ledger.sources.catalog_files import (
    read_catalogs,
    records_from_files,
    release_info,
    with_boolean_flags,
)
from ghg_ledger.sources.tables import read_table
from tests.deliveries import build_catalog_file, inbox, record
from tests.support import assert_same_rows, collect_rows, get_sample_extract_path, uid

EDGE_CASE_STRINGS = ['"},{"', "\\", '\\\\"', "]}}", "[,{", "🌳\n", "\\" * 40]
JSON_VALUES = st.recursive(
    st.sampled_from([1, None, *EDGE_CASE_STRINGS]),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.sampled_from(["data", "values", '"']), children),
)


def try_parse_json(text):
    try:
        return [json.loads(text)]
    except ValueError:
        return None


def list_or_none(value):
    for key in ("data", "values"):
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, list) else None


def test_chunked_catalog_read_matches_whole_file_read(spark):
    data_dir = get_sample_extract_path("sf0.001")
    files_df = read_table(spark, data_dir, "archivos_entrada")
    chunks_df = read_catalogs(files_df, piece_bytes=200)
    expected_df = catalog_read_records(spark, data_dir)
    assert chunks_df.filter("parte > 3").count() > 0
    assert_same_rows(
        with_boolean_flags(records_from_files(chunks_df)).select(expected_df.columns),
        expected_df,
    )
    assert_same_rows(release_info(chunks_df), release_info(read_catalogs(files_df)))


def test_chunked_read_returns_only_first_release_of_intact_catalog(spark):
    records = [record(uid(i), name=Random(i).randbytes(200).hex()) for i in range(60)]
    releases = [
        {"variable": records[:size], "version": {"name": name}}
        for size, name in ((3, "a"), (60, "b"))
    ]
    payload = json.dumps({"Metadata": releases}).encode()
    files = {
        "two": lzma.compress(b"\xef\xbb\xbf" + payload),
        "cut": build_catalog_file(*records)[:-30],
    }
    files |= {
        "unclosed": lzma.compress(payload[:-1]),
        "latin": lzma.compress(payload.replace(b'"b"', b'"\xe9"')),
    }
    chunks_df = read_catalogs(
        inbox(spark, {f"{name}.json.lzma": content for name, content in files.items()}),
        64,
    )
    assert collect_rows(records_from_files(chunks_df), "pos", "uid") == [
        (i, uid(i)) for i in range(3)
    ]
    assert collect_rows(release_info(chunks_df), "legible", "version_nombre") == [
        *[(False, None)] * 3,
        (True, "a"),
    ]
