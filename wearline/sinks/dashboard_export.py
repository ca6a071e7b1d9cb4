"""Export the dashboard's data files."""

from typing import Any

from pyspark.sql import DataFrame

from wearline.learning.saved_models import Scorer
from wearline.operators.dashboard import TOP_FEATURES
from wearline.operators.forests import get_top_features
from wearline.sinks.audit import utc_now
from wearline.sources.folders import Folder


def write_dashboard(
    folder: Folder,
    engines: DataFrame,
    scorer: Scorer,
    metrics: dict[str, Any] | None,
    dataset: str,
) -> None:
    """Write the engine records as JSON lines, and all that does not grow as ``dashboard.json``."""
    top_features = get_top_features(scorer.importance(folder.spark), TOP_FEATURES)
    summary = {
        "meta": {
            "dataset": dataset,
            "generated_at": utc_now(),
            "model": scorer.model_name.replace("_", " ").title(),
            "threshold": scorer.threshold,
            "maintenance_horizon": scorer.settings.maintenance_horizon,
        },
        "metrics": metrics,
        "feature_importance": [
            {"feature": row.feature, "importance": round(row.importance, 6)}
            for row in top_features.orderBy("importance_rank").collect()
        ],
    }
    folder.write_document("dashboard.json", summary)
    folder.write_json_lines("engines", engines)
