from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ghg_ledger.llm.fingerprints import (
    WeightedSampler,
    compare_texts,
    fingerprint_documents,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    perturb_text,
)
from tests.support import collect_rows


@pytest.mark.parametrize("weigh", [np.asarray, np.sqrt])
def test_sample_collision_rate_matches_weighted_jaccard(weigh):
    rng = Random(8)
    sampler = WeightedSampler(samples=3000, weigh=weigh)
    text = generate_text(rng, 300)
    pairs = [
        ("a b", "a a a b"),
        ("a " * 100 + "b", "a " * 10 + "b " * 10),
        ("a", "b"),
        (text, f"{text} {text}"),
    ]
    pairs += [
        (text, perturb_text(rng, text, num_changes)) for num_changes in (10, 100, 250)
    ]
    samples = sampler.sample(pa.array([text for pair in pairs for text in pair]))
    for pair, collision_rate in zip(
        pairs, (samples[::2] == samples[1::2]).mean(axis=1), strict=True
    ):
        left, right = (Counter(text.split()) for text in pair)
        intersection_weight, union_weight = (
            weigh(list(counts.values())).sum()
            for counts in (left & right, left | right)
        )
        assert collision_rate == pytest.approx(
            intersection_weight / union_weight, abs=0.03
        )


def test_fingerprint_depends_only_on_text(spark):
    rows = make_edge_case_rows()
    sampler = WeightedSampler()
    expected = [
        (doc_id, sampler.sample(pa.array([text], pa.string())).tobytes())
        for doc_id, text in rows
    ]
    assert collect_rows(
        fingerprint_documents(documents(spark, rows)), "doc_id", "fingerprint"
    ) == sort_rows(expected)
    assert collect_rows(fingerprint_documents(documents(spark, []))) == []


def test_similarity_ranges_from_zero_for_disjoint_to_one_for_same_words(spark):
    docs_df = documents(
        spark, [(1, "TWO one"), (2, "three"), (3, None), (4, "one")]
    ).withColumn("other", F.lit("one two"))
    similarities = dict(
        collect_rows(
            compare_texts(docs_df, "text", ["other"]), "doc_id", "other_likeness"
        )
    )
    assert similarities == {1: 1.0, 2: 0.0, 3: 0.0, 4: pytest.approx(0.5, abs=0.15)}
