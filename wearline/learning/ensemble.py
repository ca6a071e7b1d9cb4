"""An ensemble of Spark ML tree models that is scored and saved as a single model."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wearline.session import run_concurrently
from wearline.sources.folders import Folder

EnsembleMember = (
    RandomForestRegressionModel | GBTRegressionModel | RandomForestClassificationModel
)

_MEMBER_TYPES = {model_cls.__name__: model_cls for model_cls in EnsembleMember.__args__}
_METADATA_FILE = "members.json"


@dataclass(frozen=True)
class Ensemble:
    """A model that averages its members' predictions, weighted by tree count."""

    members: tuple[EnsembleMember, ...]

    @property
    def tree_counts(self) -> list[int]:
        """The number of trees in each member."""
        return [member.getNumTrees for member in self.members]

    def predict(self, assembled_df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, or a classifier's probability of class 1, as ``output_col``."""
        sum_df = assembled_df.withColumn(output_col, lit(0.0))
        for member, num_trees in zip(self.members, self.tree_counts, strict=True):
            scored_df = member.transform(sum_df)
            temp_cols = set(scored_df.columns) - set(sum_df.columns)
            sum_df = scored_df.withColumn(
                output_col, col(output_col) + num_trees * _prediction_column(member)
            )
            sum_df = sum_df.drop(*temp_cols)
        return sum_df.withColumn(output_col, col(output_col) / sum(self.tree_counts))

    def feature_importances(self) -> list[float]:
        """Return normalized impurity-based importances, which are uniform if no tree has a split."""
        member_importances = [
            member.featureImportances.toArray() for member in self.members
        ]
        importances = np.average(member_importances, axis=0, weights=self.tree_counts)
        importances = importances if importances.any() else np.ones_like(importances)
        return (importances / importances.sum()).tolist()

    def save(self, folder: Folder) -> None:
        """Save each member in Spark ML's native format."""
        folder.write_document(
            _METADATA_FILE, [type(member).__name__ for member in self.members]
        )
        save_tasks = (
            partial(member.save, _place(folder, i))
            for i, member in enumerate(self.members)
        )
        run_concurrently(folder.spark, *save_tasks)

    @classmethod
    def load(cls, folder: Folder) -> "Ensemble":
        """Load an ensemble written by ``save``."""
        model_classes = [
            _MEMBER_TYPES[name] for name in folder.read_document(_METADATA_FILE)
        ]
        load_tasks = (
            partial(model_cls.load, _place(folder, i))
            for i, model_cls in enumerate(model_classes)
        )
        return cls(tuple(run_concurrently(folder.spark, *load_tasks)))


def _prediction_column(member: EnsembleMember) -> Column:
    if isinstance(member, RandomForestClassificationModel):
        return vector_to_array(col("probability"))[1]
    return col("prediction")


def _place(folder: Folder, member_index: int) -> str:
    return f"{folder.path}/member-{member_index}"
