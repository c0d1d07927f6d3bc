"""Test every output column of the corpus queries against pure-Python references and the tokenizer libraries."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ghg_ledger.llm import queries
from ghg_ledger.llm.frames import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.llm.test_near_duplicates import find_reference_near_duplicates
from tests.llm.test_repeated_spans import (
    reference_flag_repeated_passages,
    reference_remove_repeated_spans,
)
from tests.llm.test_sharding import compute_reference_rendezvous_shard
from tests.support import collect_rows, get_sample_extract_path


@pytest.fixture(scope="module")
def rows():
    sample = collect_rows(
        pq.read_table(f"{get_sample_extract_path('sf0.001')}/documents.parquet"),
        "doc_id",
        "text",
    )
    return [
        *sample,
        *enumerate([*EDGE_CASE_TEXTS, "é" + "ü" * 300, "a " * 2048], 2**40),
    ]


@pytest.fixture(scope="module")
def run(spark, rows, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))

    def run_query_and_check_schema(query, schema):
        result_df = query(spark, str(corpus_dir))
        assert ", ".join(map(" ".join, result_df.dtypes)) == f"doc_id bigint, {schema}"
        return collect_rows(result_df)

    return run_query_and_check_schema


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_near_duplicate_groups(run, rows):
    actual = run(
        queries.near_duplicate_groups,
        "n_shingles bigint, component_id bigint, kept boolean",
    )
    assert actual == list(find_reference_near_duplicates(rows, 2))


def test_shard_assignments(run, rows):
    schema = "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    actual = run(queries.shard_assignments, schema)
    contents = {key: (text or "").encode() for key, text in rows}
    assert [(*row[:5], row[6]) for row in actual] == [
        (
            key,
            len(text) + 16,
            zlib.crc32(text),
            "key",
            compute_reference_rendezvous_shard(key, [1] * 40),
            compute_reference_rendezvous_shard(key, [1] * 41),
        )
        for key, text in contents.items()
    ]
    shard_slots = {row[4:6] for row in actual}
    assert len(shard_slots) == len(rows) and all(
        (shard, slot - 1) in shard_slots for shard, slot in shard_slots if slot
    )


def test_token_file_contents(run, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        run(
            queries.token_file_contents,
            "start bigint, n_tokens bigint, ids_crc32 bigint",
        )
        == expected
    )


def test_repeated_span_removal(run, rows):
    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, has_repeats boolean, text string"
    expected = zip(
        reference_remove_repeated_spans(rows, 400),
        reference_flag_repeated_passages(rows, 51),
        strict=True,
    )
    assert run(
        queries.repeated_span_removal, f"{schema}, has_repeated_passage boolean"
    ) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(starts),
            sha256(retained),
            bool(starts),
            retained.decode(errors="replace"),
            flag,
        )
        for (doc_id, size, starts, _, retained), flag in expected
    ]


def test_piece_round_trip(run, rows):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert run(
        queries.piece_round_trip,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    ) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in (
            (doc_id, tokenizer.encode(text or "")) for doc_id, text in rows
        )
    ]


def test_document_token_counts(run, rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    assert run(
        queries.document_token_counts,
        "n_bytes bigint, n_tokens bigint, over_limit boolean",
    ) == [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for (doc_id, text), count in zip(rows, counts)
    ]
