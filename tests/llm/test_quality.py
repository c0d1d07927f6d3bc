"""Test the quality classifier on held-out labels. The low-quality texts defined here are synthetic."""

from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ghg_ledger.llm import quality
from ghg_ledger.llm.frames import read_table
from ghg_ledger.llm.queries import quality_scores
from ghg_ledger.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = quality_scores(spark, data_dir)
    held_out = collect_rows(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in held_out
                    if true_label == label
                ]
            )
            >= 0.9
        )

    flipped_labels_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_rows(quality_scores(spark, str(tmp_path))) == collect_rows(scores_df)


def test_coordinate_descent_finds_maximum_margin():
    examples = [(np.array([0]), np.array([value])) for value in (3.0, 5.0, 1.0, -2.0)]
    config = quality.TrainingConfig(cost=100, tolerance=1e-6, max_epochs=5000)
    weights, bias = quality.dual_coordinate_descent(
        examples, np.array([1, 1, -1, -1]), config
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_model_matches_dense_projected_gradient_fit():
    rng = Random(3)
    texts = pa.array(
        [
            generate_text(rng, 12) + " BUY NOW!!!" * rng.randrange(3) * (n % 2)
            for n in range(40)
        ]
    )
    is_good = np.arange(40) % 2 == 0
    features = quality.indicators(texts)
    active_features = np.unique(features.flatten())
    is_present = np.array(
        [np.isin(active_features, feature_ids) for feature_ids in features.to_pylist()]
    )
    dense = is_present * np.log(
        (is_present[is_good].sum(axis=0) + 1) / (is_present[~is_good].sum(axis=0) + 1)
    )
    model = quality.fit(
        features, is_good, quality.TrainingConfig(tolerance=1e-6, max_epochs=5000)
    )
    for group_mask in (
        active_features < len(model.weights) / 2,
        active_features >= len(model.weights) / 2,
    ):
        dense[:, group_mask] /= np.linalg.norm(
            dense[:, group_mask], axis=1, keepdims=True
        ).clip(min=1e-9)
    dense = np.column_stack([dense, np.ones(40)])
    signed_features = dense * np.where(is_good, 1, -1)[:, None]
    duals = np.zeros(40)
    gram = signed_features @ signed_features.T
    for _ in range(20_000):
        duals = (duals + (1 - gram @ duals) / np.trace(gram)).clip(0, 1)
    assert model.scores(texts).to_numpy() == pytest.approx(
        (1 + np.tanh(dense @ (duals @ signed_features))) / 2, abs=1e-3
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "same", "same same", "same"]
    unbatched_features = [
        quality.indicators(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert quality.indicators(pa.array(texts)).to_pylist() == unbatched_features


@pytest.fixture
def labelled(spark):
    rng = Random(4)
    rows = [
        (
            n,
            (
                generate_text(rng, 40)
                if n % 2
                else generate_text(rng, 40).replace(" ", "## ")
            ),
        )
        for n in range(40)
    ]
    label_rows = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
    ]
    return documents(spark, rows + rows[:5] + make_edge_case_rows()), create_literal_df(
        spark, label_rows, "doc_id long, quality int"
    )


def test_scores_all_edge_case_rows_and_drops_low_quality_documents(spark, labelled):
    docs, labels_df = labelled
    model = quality.train_quality_model(docs, labels_df)
    scores = collect_rows(quality.score_documents(docs, model), "score", "predicted")
    assert len(scores) == docs.count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scores
    )
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert set(
        collect_rows(filtered_df.filter("doc_id BETWEEN 0 AND 39"), "doc_id")
    ) == {(n,) for n in range(1, 40, 2)}


def test_training_sample_respects_row_and_feature_limits(labelled):
    with patch.object(quality, "fit") as mock_fit:
        for config in (
            quality.TrainingConfig(),
            quality.TrainingConfig(max_rows=7),
            quality.TrainingConfig(max_features=500),
        ):
            quality.train_quality_model(*labelled, training=config)
    full_sample, row_limited, feature_limited = (
        call.args[0] for call in mock_fit.call_args_list
    )
    assert (len(full_sample), len(row_limited)) == (39, 7)
    assert 400 < len(feature_limited.flatten()) <= 500


def test_empty_training_set_gives_neutral_scores(spark, labelled):
    model = quality.train_quality_model(documents(spark, []), labelled[1])
    assert model.scores(pa.array(EDGE_CASE_TEXTS)).to_pylist() == [0.5] * len(
        EDGE_CASE_TEXTS
    )
