"""Tests for the quality classifier, including accuracy on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    table,
)
from tests.support import compute_roc_auc
from wearline.llm import queries
from wearline.llm.quality_classifier import (
    TrainingSettings,
    hash_ngrams,
    train_classifier,
    with_quality_score,
)

LABEL_SCHEMA = "doc_id long, quality long"
# Synthetic corpus: every other text has symbols injected to make it low quality.
TEXTS = [
    generate_text(seed, 60).replace(" ", " " if seed % 2 else "$$ ")
    for seed in range(120)
]


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


def test_classifies_held_out_documents_accurately(scores, sample_dir):
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.index
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").set_index("doc_id")
    held_out = scores[scores.held_out].join(labels, how="inner")
    assert compute_roc_auc(held_out.quality, held_out.score) > 0.97
    assert (held_out.predicted == held_out.quality).mean() > 0.95


def test_scores_ignore_held_out_labels_and_other_columns(
    spark, sample_dir, scores, tmp_path
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = scores.held_out[labels.doc_id].to_numpy()
    labels.loc[held_out, "quality"] = 1 - labels.quality
    labels.to_parquet(tmp_path / "labels.parquet")
    shuffled = pd.read_parquet(f"{sample_dir}/documents.parquet").sample(
        frac=1, random_state=0
    )
    shuffled.assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    rescored = sort_by_id(queries.quality_scores(spark, str(tmp_path)))
    assert [row.score for row in rescored] == pytest.approx(scores.score.tolist())


def test_sharded_training_on_capped_sample_is_accurate(strained):
    corpus = documents(strained, TEXTS)
    labels = table(
        strained,
        LABEL_SCHEMA,
        [(n, n % 2) for n in range(100)] + [(None, 1), (101, None)],
    )
    weights = train_classifier(
        corpus, labels, TrainingSettings(max_examples=60, shard_examples=20)
    )
    held_out = sort_by_id(with_quality_score(corpus, weights))[100:]
    assert [row.predicted for row in held_out] == [0, 1] * 10


def test_shards_long_texts_by_byte_size(spark):
    corpus = documents(spark, TEXTS)
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(120)])
    shard_bytes = sum(map(len, TEXTS)) // 3 + 1
    by_size = train_classifier(
        corpus, labels, TrainingSettings(shard_bytes=shard_bytes)
    )
    by_count = train_classifier(corpus, labels, TrainingSettings(shard_examples=40))
    assert np.allclose(by_size, by_count)
    assert not np.allclose(by_size, train_classifier(corpus, labels))


def test_l1_regularization_produces_sparse_weights(spark):
    corpus = documents(spark, TEXTS)
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(120)])
    dense, sparse = (
        train_classifier(corpus, labels, TrainingSettings(l1=l1)) for l1 in (0, 0.1)
    )
    assert 0 < np.count_nonzero(sparse) < np.count_nonzero(dense) / 10


def test_scores_default_to_half_without_labels(spark):
    corpus = documents(spark, [*EDGE_CASE_TEXTS, generate_text(0, 100_000)])
    scored = with_quality_score(
        corpus, train_classifier(corpus, table(spark, LABEL_SCHEMA, []))
    )
    assert {(row.score, row.predicted) for row in scored.collect()} == {(0.5, 1)}


def test_features_cover_full_text_and_have_unit_norm():
    text = generate_text(0, 30_000).encode()
    features, values = hash_ngrams(text, 24)
    assert np.linalg.norm(values[:-1]) == pytest.approx(1)
    assert set(features) < set(hash_ngrams(text + b" postscript", 24)[0])
    assert hash_ngrams(b"", 24)[0].tolist() == [2**24]
