"""Tree ensembles for remaining useful life (RUL) and risk. Every tree trains on the full input.

Small tables are fitted with Spark ML. Because it caches a wide copy of the rows for each fit, large
tables instead grow the same kinds of trees from one binned copy and convert them to Spark ML models.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wearline.functions.numeric import floor_at_zero
from wearline.learning import growth
from wearline.learning.binned import BinnedRows
from wearline.learning.ensemble import Ensemble, EnsembleMember
from wearline.learning.model_files import as_model
from wearline.learning.training import TrainingSet, in_development_split
from wearline.operators.labels import compute_class_weights
from wearline.operators.metrics import BOOSTING, FOREST
from wearline.session import run_concurrently

RUL_FOREST_PARAMS = {"featureSubsetStrategy": "0.7", "minInstancesPerNode": 3}
RISK_FOREST_PARAMS = {"featureSubsetStrategy": "sqrt", "minInstancesPerNode": 2}
RUL_BOOSTING_PARAMS = {"stepSize": 0.06, "minInstancesPerNode": 20}

# Forests are trained as concurrent groups of trees. This keeps each task's node statistics within
# a small memory budget without adding sequential passes over the data.
_MAX_GROUPS = 8
_MIN_GROUP_TREES = 25
_NODE_STATISTICS_MB = 24
# While one group's splits are chosen from binned rows, the others keep the cores busy.
_MAX_CONCURRENT_BINNED_GROUPS = 3
# A boosting iteration does little work per row, so small tables run faster with few partitions.
_BOOSTING_PARTITION_ROWS = 5_000


def fit_life_forest(training: TrainingSet, rows: DataFrame) -> Ensemble:
    """Fit a random forest to the capped RUL, using the given subset of the training set."""
    if training.is_large:
        max_features = math.ceil(
            float(RUL_FOREST_PARAMS["featureSubsetStrategy"])
            * len(training.space.names)
        )
        min_leaf_rows = RUL_FOREST_PARAMS["minInstancesPerNode"]
        tree_params = growth.Rules(
            training.settings.forest_depth, min_leaf_rows, max_features
        )
        with _bin_rows(training, rows, "rul") as binned:
            return _fit_binned_forest(
                RandomForestRegressionModel,
                training,
                binned,
                tree_params,
                RUL_FOREST_PARAMS,
            )
    make_estimator = partial(RandomForestRegressor, labelCol="rul", **RUL_FOREST_PARAMS)
    return _fit_forest(training, rows, make_estimator)


def fit_life_boosting(training: TrainingSet, rows: DataFrame) -> Ensemble:
    """Fit ``n_estimators`` gradient-boosted trees to the capped RUL.

    Spark grows trees level by level, so this uses the largest depth within ``boosting_leaves``.
    """
    if training.is_large:
        return _fit_binned_boosting(training, rows)[0]
    settings = training.settings
    estimator = GBTRegressor(
        labelCol="rul",
        maxIter=settings.n_estimators,
        maxDepth=_boosting_depth(training),
        seed=settings.random_state,
        **RUL_BOOSTING_PARAMS,
    )
    coalesced_df = rows.coalesce(
        math.ceil(training.row_count / _BOOSTING_PARTITION_ROWS)
    )
    return Ensemble((estimator.fit(training.space.assemble(coalesced_df)),))


def fit_and_refit_boosting(training: TrainingSet) -> list[Ensemble]:
    """Fit boosted models on development rows and on all rows, sharing passes over one binned copy."""
    return _fit_binned_boosting(training, training.rows, in_development_split())


def fit_risk_forest(training: TrainingSet, rows: DataFrame) -> Ensemble:
    """Fit a random forest to ``maintenance_due`` with balanced class weights."""
    weights = {
        row.maintenance_due: row.class_weight
        for row in compute_class_weights(rows).collect()
    }
    class_weights = tuple(weights.get(label, 0.0) for label in (0, 1))
    weighted_df = rows.withColumn(
        "weight", lit(list(class_weights))[col("maintenance_due")]
    )
    if training.is_large:
        max_features = math.ceil(math.sqrt(len(training.space.names)))
        min_leaf_rows = RISK_FOREST_PARAMS["minInstancesPerNode"]
        tree_params = growth.Rules(
            training.settings.forest_depth, min_leaf_rows, max_features, class_weights
        )
        with _bin_rows(training, weighted_df, "maintenance_due", "weight") as binned:
            return _fit_binned_forest(
                RandomForestClassificationModel,
                training,
                binned,
                tree_params,
                RISK_FOREST_PARAMS,
            )
    # Declare both classes so the model stays binary even if only one appears in the data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    weighted_df = weighted_df.withMetadata("maintenance_due", label_metadata)
    model_params = {
        "labelCol": "maintenance_due",
        "weightCol": "weight",
        **RISK_FOREST_PARAMS,
    }
    return _fit_forest(
        training, weighted_df, partial(RandomForestClassifier, **model_params)
    )


# Fit functions for the candidate RUL models.
REGRESSOR_FITTERS = {FOREST: fit_life_forest, BOOSTING: fit_life_boosting}


def with_predicted_rul(assembled_df: DataFrame, regressor: Ensemble) -> DataFrame:
    """Add ``predicted_rul``, clamping negative predictions to zero."""
    predictions_df = regressor.predict(assembled_df, "predicted_rul")
    return predictions_df.withColumn(
        "predicted_rul", floor_at_zero(col("predicted_rul"))
    )


def with_risk(assembled_df: DataFrame, classifier: Ensemble) -> DataFrame:
    """Add ``risk``: the probability of failure within the maintenance horizon."""
    return classifier.predict(assembled_df, "risk")


def get_tree_group_sizes(num_trees: int) -> list[int]:
    """Split a forest's trees into training groups and return the size of each."""
    num_groups = max(1, min(_MAX_GROUPS, num_trees // _MIN_GROUP_TREES))
    return [
        len(range(group_index, num_trees, num_groups))
        for group_index in range(num_groups)
    ]


def _fit_forest(
    training: TrainingSet, rows: DataFrame, make_estimator: Callable[..., Estimator]
) -> Ensemble:
    settings = training.settings
    make_forest = partial(
        make_estimator,
        maxDepth=settings.forest_depth,
        maxMemoryInMB=_NODE_STATISTICS_MB,
    )
    assembled_df = training.space.assemble(rows)
    fit_tasks = [
        partial(
            make_forest(
                numTrees=num_trees, seed=settings.random_state + group_index
            ).fit,
            assembled_df,
        )
        for group_index, num_trees in enumerate(
            get_tree_group_sizes(settings.n_estimators)
        )
    ]
    return Ensemble(tuple(run_concurrently(rows.sparkSession, *fit_tasks)))


def _boosting_depth(training: TrainingSet) -> int:
    return training.settings.boosting_leaves.bit_length() - 1


def _fit_binned_boosting(
    training: TrainingSet, rows: DataFrame, part: Column | None = None
) -> list[Ensemble]:
    min_leaf_rows = RUL_BOOSTING_PARAMS["minInstancesPerNode"]
    learning_rate = RUL_BOOSTING_PARAMS["stepSize"]
    tree_params = growth.Rules(
        _boosting_depth(training), min_leaf_rows, len(training.space.names)
    )
    with _bin_rows(training, rows, "rul", part=part) as binned:
        models = growth.boost(
            binned, tree_params, training.settings.n_estimators, learning_rate
        )
    to_spark_model = partial(
        as_model, rows.sparkSession, GBTRegressionModel, **RUL_BOOSTING_PARAMS
    )
    return [Ensemble((to_spark_model(trees, binned.edges),)) for trees in models]


def _bin_rows(
    training: TrainingSet,
    rows: DataFrame,
    label_col: str,
    weight_col: str | None = None,
    part: Column | None = None,
) -> AbstractContextManager[BinnedRows]:
    feature_space = training.space
    seed = training.settings.random_state
    return BinnedRows.of(
        feature_space.filled(rows),
        feature_space.names,
        label_col,
        seed,
        weight_col,
        part,
    )


def _fit_binned_forest(
    model_cls: type[EnsembleMember],
    training: TrainingSet,
    rows: BinnedRows,
    tree_params: growth.Rules,
    model_params: dict,
) -> Ensemble:
    spark = training.rows.sparkSession
    settings = training.settings

    def fit_group(group_index: int, num_trees: int) -> EnsembleMember:
        trees = growth.grow_forest(
            rows, tree_params, num_trees, settings.random_state + group_index
        )
        return as_model(
            spark, model_cls, dict.fromkeys(trees, 1.0), rows.edges, **model_params
        )

    fit_tasks = (
        partial(fit_group, *group)
        for group in enumerate(get_tree_group_sizes(settings.n_estimators))
    )
    return Ensemble(
        tuple(
            run_concurrently(spark, *fit_tasks, at_once=_MAX_CONCURRENT_BINNED_GROUPS)
        )
    )
