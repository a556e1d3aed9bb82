"""Intermediate tables materialized to shared storage, so that they survive executor loss."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfsort.session import new_scratch_path

# Delete shuffle files when the write finishes instead of waiting for garbage collection, and send
# text to Python workers in smaller Arrow batches.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Maps each session with these overrides to its active writer count and its original settings.
_overridden_sessions: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_session_conf_lock = threading.Lock()


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A materialized table. ``totals`` holds its row count (``rows``) and any other aggregates."""

    frame: DataFrame
    totals: dict[str, Any]


def store(df: DataFrame, *totals: str, folder: str | None = None) -> StoredTable:
    """Materialize ``df`` without automatic cleanup, for tables that back a returned DataFrame."""
    return _write_table(
        df, folder or new_scratch_path(df.sparkSession, "result"), totals
    )


class ScratchSpace:
    """Context manager for the temporary tables of one operator run. Deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[StoredTable, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(
        self, df: DataFrame, *totals: str, partition_by: str | None = None
    ) -> StoredTable:
        """Write ``df`` to a new folder, computing the ``totals`` aggregates in the same pass."""
        folder = new_scratch_path(self.spark, "scratch")
        try:
            table = _write_table(df, folder, totals, partition_by)
        except BaseException:
            self._remove(folder)
            raise
        self._folders[table] = folder
        return table

    def release(self, *tables: StoredTable) -> None:
        """Delete tables written by this scratch space. They must not be read afterwards."""
        for table in tables:
            self._remove(self._folders.pop(table))

    def _remove(self, folder: str) -> None:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce executor disk and memory usage during writes.

    These settings are session-wide, so the override is reference-counted across threads: the first
    writer saves the original values and the last one restores them.
    """
    with _session_conf_lock:
        n_writers, original_conf = _overridden_sessions.get(spark, (0, None))
        original_conf = original_conf or {
            name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF
        }
        _overridden_sessions[spark] = n_writers + 1, original_conf
    try:
        _apply_conf(spark, _LOW_FOOTPRINT_CONF)
        yield
    finally:
        with _session_conf_lock:
            n_writers, original_conf = _overridden_sessions.pop(spark)
            if n_writers > 1:
                _overridden_sessions[spark] = n_writers - 1, original_conf
            else:
                _apply_conf(spark, original_conf)


def _apply_conf(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


def _write_table(
    df: DataFrame, folder: str, totals: tuple[str, ...], partition_by: str | None = None
) -> StoredTable:
    spark = df.sparkSession
    observation = Observation()
    observed_df = df.observe(observation, *map(F.expr, ("count(*) AS rows", *totals)))
    with frugal(spark):
        observed_df.write.parquet(folder, partitionBy=partition_by)
    return StoredTable(spark.read.schema(df.schema).parquet(folder), observation.get)
