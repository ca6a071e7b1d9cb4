"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). The
optimizer state defines a quadratic objective per weight, so shards are trained in parallel and the
final model minimizes the sum of their objectives.
"""

import math
import zlib
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    crc32,
    length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from wearline.llm.corpus import (
    limit_python_batches,
    apply_text_transform,
    to_utf8,
    with_struct_fields,
)
from wearline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Below 0.5 to favor recall: dropping a good document is worse than keeping a poor one.
DEFAULT_THRESHOLD = 0.3

# Word shape features preserve case, length and punctuation, so they generalize to unseen words.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_REPEATED_WORD_SHAPE = zlib.crc32(b"the same again")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small relative to the unit-norm text features, so that they fit the labels before the intercept does.
_INTERCEPT_VALUE = 0.2


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training the classifier.

    ``max_examples`` caps the number of labeled documents; larger inputs are randomly but
    reproducibly sampled. Each task trains on about ``shard_examples`` examples, or fewer if their
    texts exceed ``shard_bytes``. The model has ``2**hash_bits`` weights and an intercept. ``alpha``
    and ``beta`` control the per-coordinate learning rate.
    """

    max_examples: int = 20_000
    shard_examples: int = 2_000
    shard_bytes: int = 32 * 2**20
    hash_bits: int = 18
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.01


def is_held_out(folds: int = 5) -> Column:
    """Return a deterministic predicate that selects one in ``folds`` documents for the test set."""
    return crc32(to_utf8(col("doc_id").cast("string"))) % folds == 0


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> np.ndarray:
    """Fit and return weights that predict ``labels.quality`` (0 or 1) from the text alone.

    Labels with a null ID or value are ignored, and multiple labels for an ID are averaged. Each ID
    yields one example, using the text that sorts last in byte order. With no labels, all weights
    are zero and every text scores 0.5.
    """
    sampled_labels = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    examples = materialize(
        documents.select("doc_id", to_utf8("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    n_examples, total_bytes = examples.agg(count("*"), F.sum(length("text"))).first()
    n_shards = math.ceil(
        max(
            1,
            n_examples / settings.shard_examples,
            (total_bytes or 0) / settings.shard_bytes,
        )
    )

    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, settings)

    z = col("z")
    merged_state = (
        examples.withColumn("shard", pmod(xxhash64("doc_id"), n_shards))
        .groupBy("shard")
        .applyInArrow(train, "feature long, z float, curvature float")
        .groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("curvature").alias("curvature"))
        .filter(F.abs(z) > settings.l1)
        .toArrow()
    )
    weights = np.zeros(2**settings.hash_bits + 1)
    totals = (merged_state[name].to_numpy() for name in ("z", "curvature"))
    weights[merged_state["feature"].to_numpy()] = _compute_ftrl_weights(
        *totals, settings
    )
    return weights


def with_quality_score(
    documents: DataFrame, weights: np.ndarray, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts are scored by the intercept alone. Requires no shuffle.
    """
    limit_python_batches(documents.sparkSession)
    hash_bits = len(weights).bit_length() - 1
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        vectors = (hash_ngrams(text, hash_bits) for text in texts.to_pylist())
        margins = (
            broadcast_weights.value[indices] @ values for indices, values in vectors
        )
        return pa.array(map(_sigmoid, margins), pa.float64())

    scored = with_struct_fields(
        documents, struct(score(to_utf8("text")).alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, weights: np.ndarray, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep documents that score at least ``threshold``, preserving the input schema."""

    def filter_by_score(df: DataFrame) -> DataFrame:
        return with_quality_score(df, weights, threshold).filter("predicted = 1")

    return apply_text_transform(documents, filter_by_score)


def hash_ngrams(text: bytes, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash word and word-shape unigrams and bigrams into a sparse ``(indices, values)`` vector.

    Values are square roots of relative frequencies, so texts of all lengths have unit norm. The
    last feature is the intercept.
    """
    words = np.fromiter(map(zlib.crc32, text.lower().split()), np.uint64)
    shapes = np.fromiter(
        map(zlib.crc32, text.translate(_WORD_SHAPE_TABLE).split()), np.uint64
    )
    shapes[1:][words[1:] == words[:-1]] = _REPEATED_WORD_SHAPE
    ngrams = [
        words,
        words[:-1] << 32 | words[1:],
        ~shapes,
        ~(shapes[:-1] << 32 | shapes[1:]),
    ]
    hashed = (np.concatenate(ngrams) * _HASH_MULTIPLIER >> (64 - hash_bits)).astype(
        np.int32
    )
    indices, counts = np.unique(hashed, return_counts=True)
    values = np.sqrt(counts / max(len(hashed), 1))
    return np.append(indices, 2**hash_bits), np.append(values, _INTERCEPT_VALUE)


def _train_shard(shard: pa.Table, settings: TrainingSettings) -> pa.Table:
    """Train on one shard and return its FTRL state, which is independent of input row order."""
    shard = shard.sort_by("doc_id")
    vectors = [hash_ngrams(text.as_py(), settings.hash_bits) for text in shard["text"]]
    labels = shard["label"].to_pylist()
    z = np.zeros(2**settings.hash_bits + 1)
    gradient_norm = np.zeros_like(z)
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for i in rng.permutation(len(labels)):
            indices, values = vectors[i]
            norm = gradient_norm[indices]
            weights = _compute_ftrl_weights(
                z[indices], (settings.beta + norm) / settings.alpha, settings
            )
            gradient = (_sigmoid(weights @ values) - labels[i]) * values
            gradient_norm[indices] = new_norm = np.sqrt(norm**2 + gradient**2)
            z[indices] += gradient - (new_norm - norm) / settings.alpha * weights
    active_indices = np.flatnonzero(gradient_norm)
    curvature = (settings.beta + gradient_norm[active_indices]) / settings.alpha
    return pa.table(
        {
            "feature": active_indices,
            "z": np.float32(z[active_indices]),
            "curvature": np.float32(curvature),
        }
    )


def _compute_ftrl_weights(
    z: np.ndarray, curvature: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Return the weights that minimize the regularized objective; L1 zeroes out weak features."""
    return (np.clip(z, -settings.l1, settings.l1) - z) / (curvature + settings.l2)


def _sigmoid(margin: float) -> float:
    return (1 + math.tanh(margin / 2)) / 2
