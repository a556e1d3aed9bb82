"""Spark session utilities: session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.sql import records_literal

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Most stages are tiny in local mode. These settings reduce the fixed per-stage overhead of
# zeroing large memory pages, compiling generated code and rendering plan descriptions.
_LOCAL_MODE_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config. The library also works with other sessions."""
    builder = SparkSession.builder.appName("shelfsort").config(map=_RECOMMENDED_CONF)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_MODE_CONF if _is_local(master) else {}
        )
    return builder.config(map=dict(conf or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch output.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary
    directory, which is deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not _is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the aliased aggregates ``metric_exprs`` in the same pass.

    Metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, *map(F.expr, metric_exprs)))
    return checkpointed_df, observation.get


def write_with_metrics(
    df: DataFrame, path: str, *metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_with_metrics`, but write Parquet to allow column pruning."""
    observation = Observation()
    df.observe(observation, *map(F.expr, metric_exprs)).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return rows


def create_literal_df(
    spark: SparkSession, records: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``records`` using SQL literals, avoiding Python workers."""
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline({records_literal(records, schema)})"
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shelfsort-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
