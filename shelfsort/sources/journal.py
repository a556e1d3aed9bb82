"""A write-ahead journal in a shared folder that survives task failures.

Anything a task returns or writes through Spark is lost if the task fails. A journal entry is
durable as soon as it is written, which makes it suitable for the results of slow, paid API calls.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from shelfsort.sources.filesystem import Storage, escape_glob, resolve_arrow_path

_CLOSED_MARKER = "_closed"


class Journal:
    """Executor-side access to a folder of JSON entries. Uses Arrow, as tasks have no JVM access.

    ``folder`` must be fully qualified, as returned by :meth:`Storage.qualify`, and be on a mounted
    file system, HDFS, S3, Google Cloud Storage or Azure.
    """

    def __init__(self, folder: str):
        self._files, self._folder = resolve_arrow_path(folder)
        self._files.create_dir(self._folder)

    @property
    def is_closed(self) -> bool:
        """Whether the job has been aborted, in which case tasks should not start new work."""
        return self._has(_CLOSED_MARKER)

    def read(self, key: object) -> dict[str, Any] | None:
        """Return the entry for ``key``, or None if it does not exist."""
        if not self._has(f"{key}.json"):
            return None
        with self._files.open_input_stream(f"{self._folder}/{key}.json") as stream:
            return json.loads(stream.read())

    def write(self, key: object, entry: dict[str, Any]) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial entry."""
        temp_path = f"{self._folder}/.{uuid.uuid4().hex}.draft"
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(entry).encode())
        self._files.move(temp_path, f"{self._folder}/{key}.json")

    def _has(self, filename: str) -> bool:
        return self._files.get_file_info(f"{self._folder}/{filename}").is_file


def close_journal(spark: SparkSession, folder: str) -> None:
    """Signal a failed job's tasks not to start new work, as Spark takes a while to cancel them."""
    Storage(spark).write_bytes(f"{folder}/{_CLOSED_MARKER}", b"")


def read_journal(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all journal entries into a DataFrame."""
    return spark.read.json(escape_glob(folder), schema, mode="FAILFAST")
