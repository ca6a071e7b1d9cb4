"""Flag out-of-distribution readings using an outlier score, where lower is more anomalous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from wearline.functions.numeric import to_exact_fraction, to_indicator
from wearline.operators.statistics import column_quantiles
from wearline.session import materialize
from wearline.settings import OPERATIONS, OperationsSettings

# Number of development readings used as the normal baseline when training an outlier model.
REFERENCE_ROWS = 10_000


def outlier_limit(
    reference_df: DataFrame, settings: OperationsSettings = OPERATIONS
) -> float | None:
    """Return the ``ood_score`` threshold at the configured reference quantile, or None if empty."""
    scores_df = materialize(reference_df.select("ood_score"))
    quantiles = column_quantiles(
        scores_df, "ood_score", [to_exact_fraction(settings.ood_reference_quantile)]
    )
    return quantiles[0] if quantiles else None


def with_outlier_flag(df: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``ood_threshold`` and flag scores below it as ``out_of_distribution``."""
    threshold_col = lit(threshold).cast("double")
    is_outlier = coalesce(col("ood_score") < threshold_col, lit(False))
    return df.withColumns(
        {"ood_threshold": threshold_col, "out_of_distribution": is_outlier}
    )


def outlier_rate() -> Column:
    """Return an aggregate of the fraction of rows flagged as outliers."""
    return avg(to_indicator(col("out_of_distribution")))
