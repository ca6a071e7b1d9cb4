"""Spark session setup, configuration lookups, and the shared checkpoint directory."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MIN_SEGMENT_ROWS = "spark.wearline.minSegmentRows"
MAX_BROADCAST_BYTES = "spark.wearline.maxBroadcastBytes"
MIN_BINNED_ROWS = "spark.wearline.minBinnedRows"

_DEFAULT_LIMITS = {
    MIN_SEGMENT_ROWS: 20_000,
    MAX_BROADCAST_BYTES: 64 * 2**20,
    MIN_BINNED_ROWS: 50_000,
}
_HUGE_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def build_session(
    master: str | None = None, options: dict[str, Any] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("wearline").config(
        map=defaults | (options or {})
    )
    return tune_for_wide_rows(
        (builder.master(master) if master else builder).getOrCreate()
    )


def tune_for_wide_rows(spark: SparkSession) -> SparkSession:
    """Limit generated method size to allow JIT compilation, unless a limit is already configured.

    Whole-stage codegen over all sensors produces a method larger than 8000 bytes, which HotSpot
    only interprets, making rolling features five times slower. With this limit, Spark splits such a
    stage into small methods instead. Results do not change.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT, "8000")
    return spark


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return a wearline size limit from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results that must survive executor loss.

    It must be configured on a cluster. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or active_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wearline-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's helpers by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
