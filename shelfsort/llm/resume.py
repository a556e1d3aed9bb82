"""Durable checkpoints for long-running jobs, so that a rerun can skip completed stages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfsort.llm.scratch import store
from shelfsort.sources.filesystem import Storage

_TEXT_BYTES = "coalesce(sum(octet_length(text)), 0) AS text_bytes"


def run_checkpointed_stage(
    spark: SparkSession,
    checkpoint_dir: str,
    stage_name: str,
    input_paths: Sequence[str],
    compute: Callable[[], DataFrame],
) -> str:
    """Return the path of a stage's Parquet output, calling ``compute`` if it is missing or stale.

    The manifest ``<stage_name>.json`` in ``checkpoint_dir`` is written last. It records the output
    ``table`` with its ``rows`` and ``text_bytes``, and stays valid until a file under
    ``input_paths`` is added, removed or rewritten. Each attempt writes to a new table, so existing
    output is never overwritten and partial output is never read.
    """
    storage = Storage(spark)
    manifest_path = f"{checkpoint_dir}/{stage_name}.json"
    fingerprint = _fingerprint_inputs(spark, input_paths)
    manifest = storage.read_json(manifest_path)
    if manifest is None or manifest["inputs"] != fingerprint:
        table_name = f"{stage_name}-{uuid.uuid4().hex[:12]}"
        output = store(compute(), _TEXT_BYTES, folder=f"{checkpoint_dir}/{table_name}")
        manifest = {"table": table_name, "inputs": fingerprint} | output.totals
        storage.write_json(manifest_path, manifest)
    return f"{checkpoint_dir}/{manifest['table']}"


def _fingerprint_inputs(spark: SparkSession, input_paths: Sequence[str]) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading their content."""
    files_df = spark.read.load(
        list(input_paths), "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
