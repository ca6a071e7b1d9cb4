"""Forest models stored as a table with one row per tree node.

Spark ML cannot load this format, so scoring broadcasts the nodes as flat arrays and runs a
vectorized traversal of all trees for each Arrow batch.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    desc,
    expr,
    first,
    try_divide,
)

from wearline.functions.numeric import floor_at_zero
from wearline.operators.ranking import get_top_n
from wearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

RUL_FOREST = "rul_forest"
RISK_FOREST = "risk_forest"
OUTLIER_FOREST = "outlier_forest"
NO_CHILD = -1

# Number of rows sampled to train each tree of an isolation forest.
ISOLATION_SAMPLE_SIZE = 256
EULER_GAMMA = 0.5772156649

# Maximum forest size to broadcast, at 40 bytes per node.
MAX_NODES = 10_000_000
# Row-tree pairs per traversal batch, small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class Forest:
    """A forest's nodes as flat arrays. Both child indices of a leaf point to the leaf itself."""

    features: tuple[str, ...]
    roots: np.ndarray
    feature_no: np.ndarray
    threshold: np.ndarray
    right_then_left: np.ndarray
    value: np.ndarray
    depth: int

    def mean_leaf_value(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's mean leaf value across trees. NaN compares false, so it goes right."""
        batch_size = max(1, _TRAVERSAL_BATCH_SIZE // len(self.roots))
        means = np.empty(len(matrix))
        for start in range(0, len(matrix), batch_size):
            batch = np.ascontiguousarray(matrix[start : start + batch_size])
            row_offsets = np.arange(len(batch))[:, None] * len(self.features)
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                values = batch.take(row_offsets + self.feature_no.take(nodes))
                goes_left = values <= self.threshold.take(nodes)
                nodes = self.right_then_left.take(2 * nodes + goes_left)
            means[start : start + batch_size] = self.value.take(nodes).mean(axis=1)
        return means


def average_path_length(sample_sizes: np.ndarray | int) -> np.ndarray:
    """Return the expected number of splits to isolate one row in a sample of each given size."""
    clipped_sizes = np.maximum(sample_sizes, 3)
    estimate = (
        2 * (np.log(clipped_sizes - 1) + EULER_GAMMA)
        - 2 * (clipped_sizes - 1) / clipped_sizes
    )
    return np.where(np.greater(sample_sizes, 2), estimate, np.equal(sample_sizes, 2))


def build_prediction_forest(nodes_df: DataFrame, model_name: str) -> Forest:
    """Build a forest whose leaves hold the mean target of their training rows."""
    return _build_forest(nodes_df, model_name, lambda pdf: pdf["node_value"])


def build_isolation_forest(nodes_df: DataFrame) -> Forest:
    """Build the isolation forest, whose leaves hold the expected path length to isolate a row."""
    return _build_forest(
        nodes_df,
        OUTLIER_FOREST,
        lambda pdf: pdf["depth"] + average_path_length(pdf["sample_count"]),
    )


def with_predictions(
    df: DataFrame, rul_forest: Forest, risk_forest: Forest
) -> DataFrame:
    """Add ``predicted_rul`` and ``risk``. ``df`` must contain both forests' feature columns."""
    scored_df = df.withColumn(
        "_means", _mean_leaf_values(df, [rul_forest, risk_forest])
    )
    means = col("_means")
    prediction_cols = {"predicted_rul": floor_at_zero(means[0]), "risk": means[1]}
    return scored_df.withColumns(prediction_cols).drop("_means")


def with_outlier_score(
    df: DataFrame, forest: Forest, rows_per_tree: int = ISOLATION_SAMPLE_SIZE
) -> DataFrame:
    """Add ``ood_score``, which approaches -1 as a row's mean isolation path gets shorter."""
    expected_path_length = max(float(average_path_length(rows_per_tree)), 1.0)
    path_length = _mean_leaf_values(df, [forest])[0]
    return df.withColumn("ood_score", -F.pow(2.0, -path_length / expected_path_length))


def feature_importance(nodes_df: DataFrame, model_name: str) -> DataFrame:
    """Compute each split feature's share of a tree's impurity reduction, averaged over trees."""
    forest_df = nodes_df.where(col("model_name") == model_name).withColumn(
        "mass", col("sample_count") * col("impurity")
    )
    splits_df = forest_df.where(col("left_no") != NO_CHILD)
    for side in ("left", "right"):
        child_df = forest_df.selectExpr(
            "tree_no", f"node_no AS {side}_no", f"mass AS {side}_mass"
        )
        splits_df = splits_df.join(child_df, ["tree_no", f"{side}_no"])
    gains_df = (
        splits_df.groupBy("tree_no", "feature")
        .agg(F.sum(col("mass") - col("left_mass") - col("right_mass")).alias("gain"))
        .withColumn("tree_gain", F.sum("gain").over(Window.partitionBy("tree_no")))
        .where(col("tree_gain") > 0)
    )
    num_trees = gains_df.agg(count_distinct("tree_no")).scalar()
    shares_df = gains_df.groupBy("feature").agg(
        F.sum(col("gain") / col("tree_gain")).alias("share")
    )
    return shares_df.select("feature", (col("share") / num_trees).alias("importance"))


def get_top_features(importance_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` features with their rank and importance relative to the maximum."""
    ranked_df = get_top_n(
        importance_df, [desc("importance"), "feature"], n, "importance_rank"
    )
    max_importance = first("importance").over(Window.orderBy("importance_rank"))
    return ranked_df.withColumn(
        "relative_importance", try_divide("importance", max_importance)
    )


def _build_forest(
    nodes_df: DataFrame,
    model_name: str,
    leaf_value_fn: Callable[[pd.DataFrame], pd.Series],
) -> Forest:
    forest_df = nodes_df.where(col("model_name") == model_name).drop(
        "model_name", "impurity"
    )
    nodes_pdf = forest_df.limit(MAX_NODES + 1).toArrow().to_pandas()
    if nodes_pdf.empty:
        raise LookupError(f"The saved models include no {model_name}")
    if len(nodes_pdf) > MAX_NODES:
        raise ValueError(
            f"{model_name} has more than the {MAX_NODES} nodes that can be broadcast"
        )

    nodes_pdf = nodes_pdf.sort_values(["tree_no", "node_no"], ignore_index=True)
    is_split = (nodes_pdf["left_no"] != NO_CHILD).to_numpy()
    node_index = pd.MultiIndex.from_frame(nodes_pdf[["tree_no", "node_no"]])
    children = np.column_stack([nodes_pdf.index, nodes_pdf.index])
    for side, column in enumerate(["right_no", "left_no"]):
        child_keys = pd.MultiIndex.from_frame(
            nodes_pdf.loc[is_split, ["tree_no", column]]
        )
        children[is_split, side] = node_index.get_indexer(child_keys)

    roots = np.flatnonzero(nodes_pdf["node_no"] == 0)
    depths = np.zeros(len(nodes_pdf), dtype=int)
    parents = roots[is_split[roots]]
    while len(parents):
        level_nodes = children[parents].ravel()
        depths[level_nodes] = depths[parents[0]] + 1
        parents = level_nodes[is_split[level_nodes]]

    feature_no, features = pd.factorize(nodes_pdf["feature"].where(is_split))
    return Forest(
        features=tuple(features),
        roots=roots,
        feature_no=feature_no.clip(min=0),
        threshold=nodes_pdf["threshold"].to_numpy(),
        right_then_left=children.ravel(),
        value=leaf_value_fn(nodes_pdf.assign(depth=depths)).to_numpy(),
        depth=int(depths.max()),
    )


def _mean_leaf_values(df: DataFrame, forests: Sequence[Forest]) -> Column:
    """Return an array column of each forest's mean leaf value, sending features to Python once."""
    features = sorted({name for forest in forests for name in forest.features})
    feature_indices = [
        [features.index(name) for name in forest.features] for forest in forests
    ]
    broadcast_forests = df.sparkSession.sparkContext.broadcast(
        [vars(forest) for forest in forests]
    )

    @arrow_udf("array<double>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = [Forest(**fields) for fields in broadcast_forests.value]
        for batch in batches:
            flat_values = batch.flatten().to_numpy(zero_copy_only=False)
            matrix = flat_values.reshape(len(batch), len(features))
            means = [
                model.mean_leaf_value(matrix[:, indices])
                for model, indices in zip(models, feature_indices)
            ]
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(models)
            yield pa.ListArray.from_arrays(offsets, np.column_stack(means).ravel())

    return score_batches(expr(f"CAST(array({', '.join(features)}) AS array<double>)"))
