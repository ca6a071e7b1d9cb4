"""Remaining useful life (RUL) prediction and maintenance planning for engine fleets on Spark."""

from wearline.session import build_session
from wearline.settings import (
    DecisionLimits,
    ExperimentSettings,
    OperationsSettings,
    Policy,
)

__all__ = [
    "DecisionLimits",
    "ExperimentSettings",
    "OperationsSettings",
    "Policy",
    "build_session",
]
