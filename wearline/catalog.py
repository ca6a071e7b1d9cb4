"""Catalog of built-in queries and jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wearline.plans import (
    decisions,
    evaluation,
    experiments,
    fleet,
    history,
    intake,
    live,
    models,
    monitoring,
    operations,
    preparation,
    reuse,
    scoring,
    telemetry,
    uncertainty,
)

# Listed in pipeline order.
_JOB_MODULES = (
    intake,
    telemetry,
    preparation,
    models,
    experiments,
    scoring,
    evaluation,
    uncertainty,
    monitoring,
    decisions,
    operations,
    reuse,
    fleet,
    history,
    live,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in ``wearline.plans`` that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
