"""Test near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from ghg_ledger.llm.components import connected_components, contract_edges
from ghg_ledger.llm.frames import store
from ghg_ledger.llm.group_links import BlockSize
from ghg_ledger.llm.near_duplicates import (
    HammingIndex,
    Similarity,
    drop_near_duplicates,
    hamming_links,
    minhash_sketch,
    near_duplicate_components,
)
from ghg_ledger.llm.prefix_filter import split_by_rare_elements
from ghg_ledger.session import setting
from ghg_ledger.sources.tables import create_literal_df
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    perturb_text,
)
from tests.support import collect_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def find_reference_near_duplicates(rows, width):
    shingle_sets, groups = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), doc_shingles, group in zip(
        rows, shingle_sets, groups, strict=True
    ):
        member_ids = [rows[i][0] for i in range(len(rows)) if groups[i] == group]
        component_id = min(set(member_ids) - {None}, default=None)
        yield doc_id, len(doc_shingles), component_id, doc_id == component_id


def make_near_duplicate_corpus():
    rng = Random(1)
    base = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(perturb_text(rng, chain[-1], 2))
    texts = (
        [perturb_text(rng, base, rng.randrange(8)) for _ in range(120)]
        + chain
        + [base] * 30
    )
    texts += [
        base.upper(),
        base.replace(" ", "\t\n"),
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, base)]


@pytest.mark.parametrize(
    ("width", "block_size"), [(2, BlockSize(rows=24)), (5, BlockSize())]
)
def test_components_match_brute_force_for_any_block_size(spark, width, block_size):
    rows = make_near_duplicate_corpus()
    components_df = near_duplicate_components(
        documents(spark, rows), Similarity(width), block_size=block_size
    )
    assert collect_rows(components_df) == sort_rows(
        find_reference_near_duplicates(rows, width)
    )


def test_prefix_filter_splits_templated_pages_without_losing_matches(spark):
    rng = Random(4)
    template = generate_text(rng, 78)
    pages = [f"{template} {generate_text(rng, 22)}" for _ in range(150)]
    pages += [
        perturb_text(rng, page, n_edits)
        for page in pages[:3]
        for n_edits in [1, 2, 3, 4] * 3
    ]
    pages += [
        f"{template} {generate_text(rng, n_words)}" for n_words in range(5, 20, 2)
    ]
    rows = list(enumerate(rng.sample(pages, len(pages))))
    with patch(
        "ghg_ledger.llm.shingles.split_by_rare_elements", wraps=split_by_rare_elements
    ) as split_spy:
        components_df = near_duplicate_components(
            documents(spark, rows), block_size=BlockSize(rows=8)
        )
    split_spy.assert_called_once()
    assert collect_rows(components_df) == sort_rows(
        find_reference_near_duplicates(rows, 5)
    )


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(chunks=3, chunk_symbols=5, chunk_errors=2)]
)
def test_links_signatures_within_radius_with_evenly_distributed_mismatches(
    spark, index
):
    rng, rows = np.random.default_rng(0), []
    for pair in range(40):
        first = rng.integers(
            2**16, size=(index.chunks, index.chunk_symbols), dtype="<u2"
        )
        second = first.copy()
        for chunk in range(index.chunks):
            n_mismatches = index.chunk_errors + (chunk != pair % index.chunks)
            second[
                chunk, rng.choice(index.chunk_symbols, n_mismatches, replace=False)
            ] ^= 1
        assert (first != second).sum() == index.radius
        rows += [(2 * pair, first.tobytes()), (2 * pair + 1, second.tobytes())]
    edges_df = hamming_links(
        create_literal_df(spark, rows, "node long, payload binary"), index, index.radius
    )
    assert collect_rows(edges_df) == [(2 * pair + 1, 2 * pair) for pair in range(40)]


@pytest.mark.parametrize("copies", [1000, 4000])
def test_edge_count_is_linear_in_near_duplicate_group_size(spark, copies):
    rng, index = Random(5), HammingIndex()
    base = generate_text(rng, 150)
    docs = documents(
        spark, [(node, perturb_text(rng, base, 2)) for node in range(copies)]
    )
    signatures_df = docs.select(
        docs.doc_id.alias("node"),
        minhash_sketch(docs.text, 2)["signature"].alias("payload"),
    )
    edges_df = hamming_links(store(signatures_df, "signatures"), index, index.radius)
    assert edges_df.count() <= 10 * copies
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert copies - 1 <= contract_edges(edges_df).count() <= 1.25 * copies


def test_long_chain_forms_one_component(spark):
    nodes = Random(2).sample(range(40), 40)
    edges_df = create_literal_df(
        spark,
        [*zip(nodes, nodes[1:], strict=False), (50, 51), (60, 60)],
        "a long, b long",
    )
    assert collect_rows(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(3)
    first, second, third = (generate_text(rng, 100) for _ in range(3))
    expected = [(None, third), (1, first), (5, second), (7, ""), (8, ""), (9, None)]
    docs = documents(
        spark,
        [
            *expected,
            (2, perturb_text(rng, first, 1)),
            (None, first),
            (5, second),
            (None, third),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == expected


def test_single_search_deduplicates_current_and_original_texts_without_cross_matching(
    spark,
):
    rng = Random(4)
    a, b, c, d, e, f, g = (generate_text(rng, 100) for _ in range(7))
    words = generate_text(rng, 120).split(" ")
    start, bridge, end = (
        " ".join(words[offset : offset + 100]) for offset in (0, 8, 16)
    )
    # Doc 2 is a near duplicate of 1 by original text, and 4 of 3 by current text. Doc 3's current text equals
    # 1's original, and 5 and 6 are connected only through a removed row; neither case counts as a match.
    docs = documents(
        spark,
        [
            (1, b),
            (2, c),
            (3, a),
            (4, perturb_text(rng, a, 1)),
            (5, d),
            (6, e),
            (7, bridge),
        ],
    )
    originals = [
        (0, bridge),
        (1, a),
        (2, perturb_text(rng, a, 1)),
        (3, f),
        (4, g),
        (5, start),
        (6, end),
    ]
    with patch(
        "ghg_ledger.llm.near_duplicates.hamming_links", wraps=hamming_links
    ) as search_spy:
        deduplicated_df = drop_near_duplicates(
            docs, originals=documents(spark, originals)
        )
    assert collect_rows(deduplicated_df, "doc_id") == [(1,), (3,), (5,), (6,), (7,)]
    assert search_spy.call_count == 1


def test_empty_input_has_no_components(spark):
    assert collect_rows(near_duplicate_components(documents(spark, []))) == []
