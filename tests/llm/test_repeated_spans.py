"""Test repeated-span removal against a brute-force count of all sliding windows."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ghg_ledger.llm.repeated_spans import remove_repeated_spans
from ghg_ledger.llm.suffix_sort import find_duplicate_windows
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    perturb_text,
)
from tests.support import collect_rows


def reference_remove_repeated_spans(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        is_removed = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                is_removed[i : i + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), boundaries[::2], boundaries[1::2], np.frombuffer(
            text, np.uint8
        )[~is_removed].tobytes()


def reference_flag_repeated_passages(rows, n_words):
    texts = [(text or "").encode().split() for _, text in rows]
    passages = [
        [b" ".join(text[i : i + n_words]) for i in range(len(text) - n_words + 1)]
        for text in texts
    ]
    counts = Counter(passage for doc_passages in passages for passage in doc_passages)
    return [
        any(counts[passage] > 1 for passage in doc_passages)
        for doc_passages in passages
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab", b"abababab"]), max_size=40),
    st.integers(1, 20),
)
def test_radix_sort_orders_and_groups_duplicate_windows(parts, window_size):
    text = b"".join(parts)
    windows = [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
    suffixes, group_starts = find_duplicate_windows(
        np.frombuffer(text, np.uint8), np.arange(len(windows)), window_size
    )
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[i] for i in suffixes] == duplicates
    assert [windows[i] for i in suffixes[group_starts]] == sorted(set(duplicates))


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(400, 1 << 20), (400, 3000), (21, 400), (5, 1 << 20)]
)
def test_removed_spans_match_reference_regardless_of_skewed_anchor_splitting(
    spark, window, block_bytes
):
    rng = Random(9)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 2000)
    full_window = rng.randbytes(200).hex()
    texts = [
        f"{generate_text(rng, rng.randrange(60))}{passage}{generate_text(rng, rng.randrange(60))}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        "x" + perturb_text(rng, long_text, 25),
        f"<{full_window}>",
        f"[{full_window}]",
        f"({full_window[1:]})",
    ]
    texts += [
        full_window[:200],
        full_window[200:],
        "z" * 401,
        "y" * 400,
        "uvw" * 3000,
        generate_text(rng, 80) * 2,
        *[passage] * 20,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeated_spans(documents(spark, rows), window, block_bytes)
    flattened_df = result_df.select(
        "doc_id", "n_bytes", "spans.start", "spans.stop", "kept"
    )
    assert collect_rows(flattened_df) == sort_rows(
        reference_remove_repeated_spans(rows, window)
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_repeated_passages_shorter_than_window_are_flagged_but_not_removed(
    spark, block_bytes
):
    rng = Random(4)
    sizes = {"a": 70, "b": 51, "c": 50, "d": 51}
    common, at_threshold, below_threshold, self_repeated = (
        [f"{letter}{i}" for i in range(size)] for letter, size in sizes.items()
    )
    passages = [
        *[" ".join(common)] * 40,
        " ".join(at_threshold),
        "\n\t".join(at_threshold),
        " ".join(self_repeated * 2),
    ]
    passages += [" ".join(below_threshold)] * 300
    texts = [
        f"{generate_text(rng, 9)} <{i} {passage} {i}> {generate_text(rng, 9)}"
        for i, passage in enumerate(passages)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = remove_repeated_spans(
        documents(spark, rows), block_bytes=block_bytes, passage_words=51
    )
    actual = collect_rows(
        result_df.select(
            "doc_id",
            "n_bytes",
            "spans.start",
            "spans.stop",
            "kept",
            "has_repeated_passage",
        )
    )
    expected = zip(
        reference_remove_repeated_spans(rows, 400),
        reference_flag_repeated_passages(rows, 51),
        strict=True,
    )
    assert actual == sort_rows((*row, flag) for row, flag in expected)
    assert [
        doc_id for doc_id, _, starts, *_, flag in actual if flag and not starts
    ] == list(range(43))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_spans(documents(spark, []))) == []
