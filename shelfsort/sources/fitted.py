"""Save and load a fitted scorer as a weights table and a small JSON metadata file."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsort.sources.filesystem import Storage, escape_glob


def save_fitted(table: DataFrame, folder: str, kind: str, **details: Any) -> None:
    """Write ``table`` under a unique name, then point the metadata file at it.

    Jobs that are scoring with an earlier version in the same folder are unaffected.
    """
    table_name = f"{kind}-{uuid.uuid4().hex[:12]}"
    table.write.parquet(f"{folder}/{table_name}")
    metadata = {
        "table": table_name,
        "schema": table.schema.jsonValue(),
        "details": details,
    }
    Storage(table.sparkSession).write_json(f"{folder}/{kind}.json", metadata)


def load_fitted(
    spark: SparkSession, folder: str, kind: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Load the table and details most recently saved in ``folder``. Raise if there are none."""
    metadata = Storage(spark).read_json(f"{folder}/{kind}.json")
    if metadata is None:
        raise FileNotFoundError(
            f"No fitted {kind} in {folder}; fit and save one first."
        )
    reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
    return (
        reader.parquet(escape_glob(f"{folder}/{metadata['table']}")),
        metadata["details"],
    )
