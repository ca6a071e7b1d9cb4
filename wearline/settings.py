"""Experiment and maintenance policy settings.

The fields of both settings classes are used to derive the run ID. All except the tree size
parameters are also columns of the run history.
"""

from dataclasses import asdict, dataclass, replace


@dataclass(frozen=True)
class ExperimentSettings:
    """Settings for labeling, model training, and decision costs."""

    # Labels, in cycles. Wear is not visible early in life, so the target is capped (None: no cap).
    rul_cap: int | None = 125
    maintenance_horizon: int = 30
    # Training: fraction of engines held out, random seed, and number of trees per model.
    validation_size: float = 0.2
    random_state: int = 42
    n_estimators: int = 300
    # Costs and benefits: an unnecessary shop visit, a missed failure, and a prevented failure.
    false_positive_cost: int = 100_000
    false_negative_cost: int = 200_000
    true_positive_value: int = 300_000
    # Tree size: maximum depth for forests and maximum leaves for boosted trees. Each additional
    # level costs a pass over the data and doubles a model's node count.
    forest_depth: int = 8
    boosting_leaves: int = 31

    def __post_init__(self) -> None:
        if not 0 < self.validation_size < 1:
            raise ValueError("validation_size must lie strictly between 0 and 1")
        if self.n_estimators < 1:
            raise ValueError("n_estimators must be at least 1")
        if not 1 <= self.forest_depth <= 30 or self.boosting_leaves < 2:
            raise ValueError(
                "forest_depth must be from 1 to 30, and boosting_leaves at least 2"
            )


@dataclass(frozen=True)
class OperationsSettings:
    """Settings for prediction intervals, alerting, maintenance triage, and model monitoring."""

    # Intervals: allowed miscoverage rate, and minimum coverage required for a release.
    interval_alpha: float = 0.10
    minimum_interval_coverage: float = 0.88
    # Alerts: consecutive breaches needed for a persistent alert, and the lookback window in cycles.
    persistent_cycles: int = 3
    persistence_window: int = 5
    # Triage: thresholds on conservative remaining useful life (RUL) and risk, and shop capacity.
    critical_rul_cycles: int = 7
    expedited_rul_cycles: int = 15
    planned_rul_cycles: int = 30
    critical_risk: float = 0.80
    expedited_risk: float = 0.60
    scheduled_shop_capacity: int = 10
    # Monitoring: fraction of training readings deemed out-of-distribution, and alert thresholds.
    ood_reference_quantile: float = 0.01
    psi_warning: float = 0.10
    psi_alert: float = 0.25
    maximum_ood_rate: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.interval_alpha < 1:
            raise ValueError("interval_alpha must lie strictly between 0 and 1")
        if not 1 <= self.persistent_cycles <= self.persistence_window:
            raise ValueError(
                "persistent_cycles must lie between 1 and persistence_window"
            )
        if self.scheduled_shop_capacity < 0:
            raise ValueError("scheduled_shop_capacity must not be negative")


@dataclass(frozen=True)
class DecisionLimits:
    """Decision thresholds and interval radius for one set of models.

    An operational run fits them on held-out engines. The defaults apply to the external monitoring
    service and the saved forests.
    """

    threshold: float = 0.14
    radius: float = 20.0
    ood_threshold: float = -0.56


EXPERIMENT = ExperimentSettings()
OPERATIONS = OperationsSettings()
LIMITS = DecisionLimits()


@dataclass(frozen=True)
class Policy:
    """Business overrides for the settings. Fields left as None keep their existing values."""

    maintenance_horizon: int | None = None
    true_positive_value: int | None = None
    false_positive_cost: int | None = None
    false_negative_cost: int | None = None
    interval_alpha: float | None = None
    scheduled_shop_capacity: int | None = None

    def applied(
        self,
        experiment: ExperimentSettings = EXPERIMENT,
        operations: OperationsSettings = OPERATIONS,
    ) -> tuple[ExperimentSettings, OperationsSettings]:
        """Return the experiment and operations settings with this policy's overrides applied.

        The minimum coverage for a release keeps the same offset from the target coverage.
        """
        overrides = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        if self.interval_alpha is not None:
            base_coverage = (
                operations.minimum_interval_coverage + operations.interval_alpha
            )
            overrides["minimum_interval_coverage"] = round(
                max(base_coverage - self.interval_alpha, 0.0), 12
            )

        def apply_overrides(settings):
            return replace(
                settings, **{k: v for k, v in overrides.items() if hasattr(settings, k)}
            )

        return apply_overrides(experiment), apply_overrides(operations)
