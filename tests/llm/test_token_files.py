import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ghg_ledger.llm import token_files
from ghg_ledger.llm.addressable_codes import AddressableCodes, FileWords, encode
from ghg_ledger.llm.frames import resolve_tokenizer_path
from ghg_ledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ghg_ledger.llm.segments import SegmentCache
from ghg_ledger.session import setting
from ghg_ledger.sources.tables import create_literal_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_fuzzed_texts,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.integers(0, 3000),
    st.sampled_from([None, [32], [1] * 32, [8, 8, 16], [7, 3, 13, 9]]),
)
def test_codes_support_random_access(count, widths):
    rng = np.random.default_rng(count)
    values = rng.integers(2**32, size=count, dtype=np.uint32) >> rng.integers(
        33, size=count, dtype=np.uint32
    )
    codes = AddressableCodes(encode(values, widths))
    positions = rng.permutation(count)
    assert len(codes) == count
    assert np.array_equal(codes.take(positions), values[positions])


def test_codes_compress_small_values_and_reject_invalid_input():
    values = np.array([3] * 9900 + [60_000] * 100, np.uint16)
    assert len(encode(values)) < values.nbytes / 4
    with pytest.raises(IndexError):
        AddressableCodes(encode(values))[len(values)]
    with pytest.raises(ValueError, match="cut short"):
        AddressableCodes(encode(values)[:-8])
    with pytest.raises(ValueError, match="cannot hold"):
        encode(values, [4, 4])


def test_per_word_encoding_matches_library_under_cache_eviction(library):
    encoder = token_files.ByteLevelEncoder(
        resolve_tokenizer_path(BYTE_TOKENIZER), SegmentCache(capacity=4000)
    )
    for seed in range(5):
        texts = generate_fuzzed_texts(seed)
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            library.encode(text).ids for text in texts
        ]


def test_encoder_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        token_files.ByteLevelEncoder(resolve_tokenizer_path(WORD_TOKENIZER))


def test_token_files_round_trip_in_id_order_and_support_lookups(
    spark, tmp_path, library
):
    rows = make_edge_case_rows()
    output_dir = str(tmp_path / "token files")
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with setting(spark, small_batch_conf):
        token_files.write_token_files(
            documents(spark, rows),
            output_dir,
            resolve_tokenizer_path(BYTE_TOKENIZER),
            0,
            20,
        )

    stored_rows = collect_rows(
        token_files.read_token_files(spark, output_dir),
        "start",
        "n_tokens",
        "doc_id",
        "ids",
    )
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for *_, doc_id, ids in stored_rows
    ]
    expected = sort_rows(
        (doc_id, [*library.encode(text or "").ids, 0]) for doc_id, text in rows
    )
    assert sort_rows(actual) == expected
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    lengths = [len(ids) for _, ids in actual]
    assert [row[:2] for row in stored_rows] == [
        (sum(lengths[:i]), size) for i, size in enumerate(lengths)
    ]

    doc_id, ids = max(expected, key=lambda row: len(row[1]))
    positions = [0, 511, 512, 40_000, len(ids) - 1]
    requests_df = create_literal_df(
        spark,
        [(doc_id, pos) for pos in (*positions, -1, len(ids))],
        "doc_id long, position long",
    )
    assert collect_rows(token_files.look_up_tokens(requests_df, output_dir)) == [
        (doc_id, pos, ids[pos]) for pos in positions
    ]


def test_empty_input_writes_empty_index_and_overwrite_is_rejected(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER)
    token_files.write_token_files(*args)
    assert collect_rows(token_files.read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*args)


def test_pages_are_read_on_demand_without_memory_mapping():
    class ReadTrackingFile(pa.BufferReader):
        def read_at(self, size, offset):
            read_sizes.append(size)
            return super().read_at(size, offset)

    values = np.random.default_rng(1).zipf(1.3, 200_000).astype(np.uint64) % 50_000
    read_sizes = []
    content = encode(values)
    codes = AddressableCodes(FileWords(ReadTrackingFile(content), page_words=64))
    assert codes[int(values.argmax())] == values.max()
    assert sum(read_sizes) < len(content) / 20
    assert codes.take(np.arange(len(values))).tolist() == values.tolist()
