"""A text quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of a text's hashed word n-grams and word-shape n-grams. Each is scaled by its
log-count ratio between the two classes, and a linear model with hinge loss is fitted to them by dual coordinate
descent (Hsieh et al., 2008). Training uses a bounded sample; scoring reads the full text and needs no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ghg_ledger.llm import arrays
from ghg_ledger.llm.batches import apply_batched, returning_memory, broadcast_model
from ghg_ledger.llm.frames import store
from ghg_ledger.llm.words import TokenizedTexts
from ghg_ledger.operators.keyed import keep_first

_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3, 4)
# Word and shape features are hashed into separate index ranges of this many bits each.
_FAMILY_BITS = 18
_FEATURE_BITS = _FAMILY_BITS + 1
_FEATURES = 1 << _FEATURE_BITS
_FEATURES_PER_STEP = 1 << 17

# Character class of each byte in a word shape: punctuation maps to itself, and non-ASCII bytes count as lowercase.
_BYTE_CLASS = np.full(256, ord("a"), np.uint64)
_BYTE_CLASS[list(string.punctuation.encode())] = list(string.punctuation.encode())
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASS[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample takes labelled rows in order of id hash, up to ``max_rows`` rows and ``max_features`` active features
    in total. These two limits bound training memory. ``cost`` is the SVM's C, which trades off the loss against the
    weight norm, and ``interpolation`` moves the weights towards plain naive Bayes as it approaches 0.
    """

    max_rows: int = 10_000
    max_features: int = 12_000_000
    cost: float = 1.0
    interpolation: float = 1.0
    smoothing: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 200


def _extract_word_shapes(words: TokenizedTexts, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: the classes of its first and last two bytes, and whether it repeats the previous word."""
    first, second_last, last = (
        _BYTE_CLASS[words.data[pos]]
        for pos in (
            words.starts,
            np.maximum(words.stops - 2, words.starts),
            words.stops - 1,
        )
    )
    is_run_start = arrays.run_start_mask(word_hashes)
    is_run_start[words.bounds[:-1][words.counts > 0]] = True
    return arrays.mix64(first << 24 | second_last << 16 | last << 8 | is_run_start)


def indicators(texts: pa.Array) -> pa.ListArray:
    """Return the sorted indices of each text's active features."""
    words = TokenizedTexts(texts)
    word_hashes = words.hashes()
    rows = arrays.lengths_to_parent_indices(words.counts)
    flat_indices = []
    for family, (tokens, ngram_sizes) in enumerate(
        [
            (word_hashes, _WORD_NGRAM_SIZES),
            (_extract_word_shapes(words, word_hashes), _SHAPE_NGRAM_SIZES),
        ]
    ):
        ngrams = np.zeros(len(tokens) + 1, np.uint64)
        prefix = rows << _FEATURE_BITS | family << _FAMILY_BITS
        for n in ngram_sizes:
            ngrams = (ngrams[:-1] + tokens[n - 1 :]) * arrays.GOLDEN_GAMMA
            indices = prefix[: len(ngrams)] | (ngrams >> 64 - _FAMILY_BITS).view(
                np.int64
            )
            flat_indices.append(indices[rows[: len(ngrams)] == rows[n - 1 :]])
    flat_indices = np.sort(np.concatenate(flat_indices))
    flat_indices = flat_indices[arrays.run_start_mask(flat_indices)]
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return arrays.list_array((flat_indices & _FEATURES - 1).astype(np.int32), offsets)


def _scale_features(
    features: pa.ListArray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (rows, indices, values), with each text's word and shape features L2-normalised separately."""
    indices = features.flatten().to_numpy()
    rows = arrays.lengths_to_parent_indices(features.value_lengths().to_numpy())
    values = ratios[indices]
    group_ids = rows * 2 + (indices >> _FAMILY_BITS)
    norms = np.sqrt(np.bincount(group_ids, values * values)).clip(min=1e-9)
    return rows, indices, (values / norms[group_ids]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM: the log-count ratios and a linear model over the features scaled by them."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Map each text's margin to a score between 0 and 1; 0.5 is the decision boundary."""
        rows, indices, values = _scale_features(indicators(texts), self.ratios)
        margins = (
            np.bincount(rows, values * self.weights[indices], len(texts)) + self.bias
        )
        return pa.array((1 + np.tanh(margins)) / 2, pa.float64())

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return a column that scores the full text. Null, empty and blank texts are scored by the bias alone."""
        model = broadcast_model(spark, self)
        return apply_batched(lambda texts: model.value.scores(texts), text, "double")


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the hinge loss of sparse ``examples`` (indices, values); return the weights and the bias."""
    weights = np.zeros(_FEATURES)
    bias = 0.0
    duals = np.zeros(len(examples))
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    all_rows = list(range(len(examples)))
    active_rows = all_rows
    for _ in range(training.max_epochs):
        max_violation, next_active_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            indices, values = examples[row]
            gradient = targets[row] * (weights[indices] @ values + bias) - 1
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), training.cost)
                - duals[row]
            )
            if delta:
                duals[row] += delta
                weights[indices] += delta * targets[row] * values
                bias += delta * targets[row]
                max_violation = max(max_violation, abs(gradient))
            if delta or abs(gradient) < 2 * training.tolerance:
                next_active_rows.append(row)
        if max_violation < training.tolerance and active_rows is all_rows:
            break
        # Shrinking: skip examples whose dual is at a bound until the others have converged, then recheck them all.
        active_rows = (
            all_rows if max_violation < training.tolerance else next_active_rows
        )
    return weights, float(bias)


def fit(
    features: pa.ListArray,
    is_positive: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to the ``indicators`` of labelled texts."""
    lengths = features.value_lengths().to_numpy()
    counts = np.zeros((2, _FEATURES), np.int64)
    chunks = list(arrays.slice_by_size(lengths, _FEATURES_PER_STEP))
    for chunk in chunks:
        np.add.at(
            counts.ravel(),
            np.repeat(is_positive[chunk] * _FEATURES, lengths[chunk])
            + features[chunk].flatten(),
            1,
        )
    neg_counts, pos_counts = counts
    # Smoothing in proportion to class size gives an unseen feature a log ratio of 0, even with imbalanced classes.
    prior = (is_positive.sum() + 1) / (len(is_positive) + 2)
    pos_counts = pos_counts / (2 * prior) + training.smoothing
    neg_counts = neg_counts / (2 - 2 * prior) + training.smoothing
    ratios = np.log(pos_counts / neg_counts).astype(np.float32)

    examples = []
    for chunk in chunks:
        _, indices, values = _scale_features(features[chunk], ratios)
        split_points = np.cumsum(lengths[chunk])[:-1]
        examples += zip(
            np.split(indices, split_points), np.split(values, split_points), strict=True
        )
    weights, bias = dual_coordinate_descent(
        examples, np.where(is_positive, 1.0, -1.0), training
    )
    weights = (
        training.interpolation * weights
        + (1 - training.interpolation) * np.abs(weights).mean()
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


@returning_memory()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to the texts of ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Null ids, null labels and ids with conflicting labels are excluded, and rows are deduplicated. With no training
    data, the model scores every text 0.5; with a single class, it predicts that class.
    """
    doc_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)
    ).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg(label).alias("label")).filter("label IN (0, 1)")
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        training.max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sort_key = F.struct(
        F.xxhash64("doc_id").alias("by_id"), F.xxhash64("text").alias("by_text")
    )
    features = apply_batched(indicators, F.col("text"), "array<int>")
    sample = keep_first(labelled_docs.withColumn("rank", sort_key), ["rank"], "doc_id")
    sample = sample.select("rank", "label", features.alias("features"))
    sample = store(sample.withColumn("size", F.size("features")), "quality-sample")

    sizes = (
        sample.select("rank.*", "size")
        .orderBy("by_id", "by_text")
        .take(training.max_rows)
    )
    n_rows = np.searchsorted(
        np.cumsum([row.size for row in sizes]), training.max_features, "right"
    )
    cutoff = sizes[n_rows - 1] if n_rows else None
    within_limit = (
        F.col("rank") <= F.struct(*(F.lit(value).cast("long") for value in cutoff[:2]))
        if cutoff
        else F.lit(False)
    )
    table = (
        sample.filter(within_limit)
        .orderBy("rank")
        .select("label", "features")
        .toArrow()
        .combine_chunks()
    )
    pa.default_memory_pool().release_unused()
    features = (
        table["features"].chunk(0) if len(table) else pa.array([], pa.list_(pa.int32()))
    )
    return fit(features, table["label"].to_numpy() == 1, training)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5), replacing any columns with those names.

    The score depends only on the text, so duplicate rows get the same score. Empty input returns no rows.
    """
    scored_docs = docs.withColumn(
        "score", model.score(docs.sparkSession, F.col("text"))
    )
    return scored_docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows whose text scores at least 0.5, preserving all columns.

    Duplicate rows are all kept or all dropped. Empty input returns no rows.
    """
    return docs.filter(model.score(docs.sparkSession, F.col("text")) >= 0.5)
