"""Check token counts against the tokenizers library."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ghg_ledger.llm.counting_transducer import CountingTransducer
from ghg_ledger.llm.frames import resolve_tokenizer_path
from ghg_ledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ghg_ledger.llm.token_counts import StateMaps, TokenCounter, count_tokens
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    generate_fuzzed_texts,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def transducer():
    """Return a transducer with a low state limit to force repeated eviction of its compiled states."""
    return CountingTransducer(resolve_tokenizer_path(WORD_TOKENIZER), max_states=100)


@pytest.mark.parametrize("chunk_chars", [1, 7, 128])
def test_counts_are_independent_of_chunk_boundaries(
    transducer, library_counts, chunk_chars
):
    rng = Random(chunk_chars)
    texts = [
        "".join(chr(rng.randrange(0xD800)) + rng.choice("a1' ") for _ in range(9))
        for _ in range(200)
    ]
    texts += generate_fuzzed_texts(chunk_chars)
    assert TokenCounter(transducer, chunk_chars).count(
        pa.array(texts)
    ).to_pylist() == library_counts(texts)


def test_counts_match_library_for_sample_and_long_words(
    transducer, library_counts, duck
):
    texts = [text for (text,) in duck.sql("SELECT text FROM documents").fetchall()]
    texts += [
        "x" + "a" * 100_001,
        "-" * 70_003,
        generate_text(Random(13), 200_000).replace(" ", ""),
    ]
    assert TokenCounter(transducer).count(
        pa.array(texts)
    ).to_pylist() == library_counts(texts)


def test_prefix_scan_matches_sequential_execution():
    num_chunks, num_states = 13, 4
    exits, emitted = np.random.default_rng(0).integers(
        num_states, size=(2, num_chunks, num_states)
    )
    keys = np.arange(num_chunks)[:, None] << 32 | np.arange(num_states)
    scanned = StateMaps(keys.ravel(), exits.ravel(), emitted.ravel()).prefix_scan(
        num_chunks
    )
    states, totals = np.arange(num_states), 0
    for chunk in range(num_chunks):
        states, totals = exits[chunk, states], totals + emitted[chunk, states]
        assert np.array_equal(
            scanned.exits.reshape(num_chunks, num_states)[chunk], states
        )
        assert np.array_equal(
            scanned.emitted.reshape(num_chunks, num_states)[chunk], totals
        )


def test_count_tokens_handles_edge_cases_and_empty_input(spark, library_counts):
    path, (doc_ids, texts) = resolve_tokenizer_path(WORD_TOKENIZER), zip(
        *make_edge_case_rows(), strict=True
    )
    counts_df = count_tokens(documents(spark, make_edge_case_rows()), path)
    assert collect_rows(counts_df, "doc_id", "n_tokens") == sort_rows(
        zip(doc_ids, library_counts(texts), strict=True)
    )
    assert collect_rows(count_tokens(documents(spark, []), path)) == []


def test_transducer_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        CountingTransducer(resolve_tokenizer_path(BYTE_TOKENIZER))
