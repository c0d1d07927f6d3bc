"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ghg_ledger.llm.group_links import BlockSize
from ghg_ledger.llm.jaccard_join import JaccardJoin
from ghg_ledger.llm.part_enum import PartEnum
from ghg_ledger.llm.queries import (
    SIMILAR_DOCUMENT_COMPONENTS_SQL,
    similar_document_components,
)
from ghg_ledger.llm.shared_keys import count_shared_keys
from ghg_ledger.sources.tables import create_literal_df
from tests.llm.corpus import documents, sort_rows, generate_text
from tests.llm.test_near_duplicates import (
    find_reference_near_duplicates,
    make_near_duplicate_corpus,
    shingles,
)
from tests.support import assert_same_rows, collect_rows


def signed(scheme, ratio, *sets):
    sorted_sets = pa.array(
        [np.sort(elements).view(np.int64) for elements in sets], pa.list_(pa.int64())
    )
    return [
        {band["band"]: band for band in bands}
        for bands in scheme.sign(sorted_sets, ratio).to_pylist()
    ]


@pytest.mark.parametrize("ratio", [(4, 5), (1, 2), (1, 1)])
@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(5, 2, 1.0, 1.0), PartEnum(1, 0)]
)
def test_sets_at_threshold_always_share_required_signatures(scheme, ratio):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 130), 1000, 4321]:
        # Elements are either uniformly distributed or skewed entirely into the first subpartition.
        elements = np.sort(
            rng.integers(
                2**64 if union_size % 3 else 2**44, size=union_size, dtype=np.uint64
            )
        )
        diff_size = union_size * (ratio[1] - ratio[0]) // ratio[1]
        evenly_spaced_indices = np.linspace(0, union_size - 1, diff_size).astype(int)
        for diff_indices in (
            evenly_spaced_indices,
            rng.permutation(union_size)[:diff_size],
        ):
            for split in (0, diff_size // 2):
                left, right = signed(
                    scheme,
                    ratio,
                    *(
                        np.delete(elements, indices)
                        for indices in np.split(diff_indices, [split])
                    ),
                )
                pairs = [
                    (left[band], right[band]) for band in left.keys() & right.keys()
                ]
                overlaps = [
                    (
                        len({*a["signatures"]} & {*b["signatures"]}),
                        a["needed"],
                        b["needed"],
                    )
                    for a, b in pairs
                ]
                assert any(count >= max(required) for count, *required in overlaps)


def test_sets_with_one_third_similarity_share_too_few_signatures():
    elements = np.random.default_rng(1).integers(2**64, size=1500, dtype=np.uint64)
    left, right = signed(PartEnum(), (4, 5), elements[:1000], elements[500:])
    assert all(
        len({*left[band]["signatures"]} & {*right[band]["signatures"]})
        < left[band]["needed"]
        for band in left
    )


def test_counts_shared_keys_within_and_across_partitions(spark):
    rng = Random(2)
    key_pool = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    rows = [
        (owner, [key_pool[0], *rng.sample(key_pool[1:], owner % 20)])
        for owner in range(1, 300)
    ]
    key_counts = Counter(key for _, keys in rows for key in keys)
    disjoint_rows = [(1000, [rng.getrandbits(63)]), (1001, [])]
    keys_df = create_literal_df(
        spark, [*disjoint_rows, *rows, *disjoint_rows], "owner long, keys array<long>"
    ).coalesce(3)
    expected = [
        (owner, sum(key_counts[key] > 1 for key in keys)) for owner, keys in rows
    ]
    assert (
        collect_rows(count_shared_keys(keys_df, total_keys=10**7).filter("owner > 0"))
        == expected
    )


def test_components_and_link_counts_match_brute_force(spark):
    rng = Random(3)
    template = generate_text(rng, 60)
    chain_words = generate_text(rng, 400).split()
    pages = [
        f"{template} {generate_text(rng, num_words)}" for num_words in range(2, 80)
    ]
    # Consecutive prefixes form chains near the similarity threshold, spanning several size bands.
    chain = [
        " ".join(chain_words[: size + 4])
        for size in (4, 5, 6, 8, 10, 12, 15, 64, 80, 100, 125, 156, 196, 245)
    ]
    rows = [*make_near_duplicate_corpus(), *enumerate(pages + chain, 5000)]
    shingle_sets = [shingles(text, 5) for _, text in rows]
    link_counts = [
        sum(
            0 < 4 * len(left | right) <= 5 * len(left & right) for right in shingle_sets
        )
        - bool(left)
        for left in shingle_sets
    ]
    expected = [
        (*row[:3], count)
        for row, count in zip(
            find_reference_near_duplicates(rows, 5), link_counts, strict=True
        )
    ]

    join = JaccardJoin(documents(spark, rows), block_size=BlockSize(rows=32))
    assert collect_rows(join.link_counts()) == sort_rows(expected)
    assert collect_rows(join.components()) == sort_rows(row[:3] for row in expected)


def test_components_match_reference_sql_on_sample_data(spark, data_dir, duck):
    expected = duck.sql(SIMILAR_DOCUMENT_COMPONENTS_SQL).to_arrow_table()
    assert_same_rows(similar_document_components(spark, data_dir), expected)


def test_empty_input_has_no_links(spark):
    assert collect_rows(JaccardJoin(documents(spark, [])).link_counts()) == []
