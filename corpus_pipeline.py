"""Five-stage pipeline that converts raw documents into training tokens.

Each stage consumes the output of the previous stage. Every stage except the last preserves its
input schema.

    python corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, sha2, size

from wearline.llm.bpe import encode_documents, with_decoded_bytes
from wearline.llm.corpus import read_corpus_table
from wearline.llm.decontamination import decontaminate
from wearline.llm.line_dedup import drop_repeated_passages
from wearline.llm.quality_classifier import (
    drop_low_quality,
    is_held_out,
    train_classifier,
)
from wearline.llm.simhash import drop_near_duplicates
from wearline.llm.vocabulary import read_ranks
from wearline.session import build_session
from wearline.sources.folders import Folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-quality documents."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, train_classifier(docs, labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line passages and drop any documents this leaves empty."""
    return _refresh_n_chars(drop_repeated_passages(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip the overlap from the rest."""
    return _refresh_n_chars(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and a digest of the decoded bytes for round-trip checks."""
    ranks = read_ranks()
    return with_decoded_bytes(encode_documents(docs, ranks), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_text),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under ``work_dir`` (by default a new subdirectory of
    the shared directory) and read back by the next stage. Rerunning with the same ``work_dir``
    resumes after the last completed stage.
    """
    job_dir = Folder.for_job(spark, work_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (job_dir / name).exists():
            with job_dir.publishing(name) as staging_dir:
                staging_dir.write_table("documents", stage(spark, docs, sf_dir))
        docs = (job_dir / name).read_table("documents")
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn documents into training tokens.")
    parser.add_argument(
        "data_dir", help="holds the documents, labels and benchmark tables"
    )
    parser.add_argument("work_dir", help="receives one folder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.work_dir).show()
