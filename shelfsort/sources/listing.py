"""List text files, discover their partition columns, and detect their encodings and line endings.

A directory may contain exports from many tools, so the byte-order mark and line ending are detected
per file. This costs one short read each, and only a few bytes per file reach the driver.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import SparkSession

from shelfsort.functions.sql import literal
from shelfsort.sources.encodings import resolve_encoding
from shelfsort.sources.filesystem import Storage, escape_glob, resolve_arrow_path
from shelfsort.tuning import DRIVER_FILES

_HEAD_BYTES = 1 << 16
_BOM_BYTES = 4
_DRIVER_THREADS = 16

_SCHEME_AND_HOST = re.compile(r"\A[\w+.-]+:(?://[^/]*)?")

# Compression codecs that PyArrow does not recognize, or frames differently from Hadoop.
_HADOOP_CODECS = (".deflate", ".snappy", ".lz4", ".gzip", ".zstd")

# The placeholder that Spark and Hive use for null in partition directory names.
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Dialect(NamedTuple):
    """A file's ``encoding`` and its predominant line-ending character."""

    encoding: str
    line_end: str

    @property
    def separator(self) -> bytes:
        """The encoded line separator used to split the file."""
        return self.line_end.encode(self.encoding)


@dataclass(frozen=True)
class TextFiles:
    """A recursive listing of the non-hidden files under a set of paths.

    Attributes:
        by_dialect: Maps each dialect to the glob patterns that match exactly its files.
        folder_columns: Maps each partition column, from ``name=value`` directories, to a SQL
            expression that extracts its value from the ``file`` column. The value is null for
            files outside such a directory.
    """

    by_dialect: dict[Dialect, list[str]]
    folder_columns: dict[str, str]

    @classmethod
    def find(
        cls, spark: SparkSession, paths: list[str], encoding: str | None = None
    ) -> TextFiles:
        """List the files under the absolute ``paths``, using ``encoding`` for those with no BOM."""
        patterns = list(map(Storage(spark).pattern, paths))
        uris = sorted(spark.read.text(patterns, recursiveFileLookup=True).inputFiles())
        files_by_dialect = defaultdict(list)
        for uri, (leading_bytes, line_end) in sorted(_sniff_files(spark, uris).items()):
            if leading_bytes:
                dialect = Dialect(resolve_encoding(leading_bytes, encoding), line_end)
                files_by_dialect[dialect].append(escape_glob(unquote(uri)))
        # Spark lists one directory much faster than it looks up each file individually.
        by_dialect = (
            dict.fromkeys(files_by_dialect, patterns)
            if len(files_by_dialect) == 1
            else dict(files_by_dialect)
        )

        base_depth = len(_split_path(paths[0]))
        subdirs = (subdir for uri in uris for subdir in _split_path(uri)[base_depth:-1])
        partition_names = dict.fromkeys(
            subdir.partition("=")[0] for subdir in subdirs if "=" in subdir
        )
        return cls(
            by_dialect,
            {
                unquote(unquote(name)): _decode_partition_value(name)
                for name in partition_names
            },
        )


def _sniff_files(spark: SparkSession, uris: list[str]) -> dict[str, tuple[bytes, str]]:
    """Run :func:`_detect_bom_and_line_ending` on each file.

    For large listings, the driver opens only the files that the executors could not read.
    """
    storage, detected = Storage(spark), {}
    if len(uris) > DRIVER_FILES.get(spark):
        files_df = spark.createDataFrame(pa.table({"uri": uris}))
        repartitioned_df = files_df.repartition(spark.sparkContext.defaultParallelism)
        detected_df = repartitioned_df.mapInArrow(
            _sniff_in_task, "uri string, mark binary, line_end string"
        )
        detected = {
            uri: (bytes(leading_bytes), line_end)
            for uri, leading_bytes, line_end in detected_df.collect()
        }

    def sniff_on_driver(uri: str) -> tuple[bytes, str]:
        return _detect_bom_and_line_ending(storage.read_head(unquote(uri), _HEAD_BYTES))

    remaining_uris = [uri for uri in uris if uri not in detected]
    with ThreadPoolExecutor(_DRIVER_THREADS) as pool:
        return detected | dict(
            zip(remaining_uris, pool.map(sniff_on_driver, remaining_uris))
        )


def _sniff_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Detect BOMs and line endings on an executor.

    Python workers lack Hadoop's connectors and credentials, so a task stops at its first failure.
    """
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        if uri.endswith(_HADOOP_CODECS):
            continue
        try:
            filesystem, path = resolve_arrow_path(unquote(uri))
            with filesystem.open_input_stream(path) as stream:
                leading_bytes, line_end = _detect_bom_and_line_ending(
                    stream.read(_HEAD_BYTES)
                )
        except (OSError, pa.ArrowException):
            return
        yield pa.record_batch(
            {"uri": [uri], "mark": [leading_bytes], "line_end": [line_end]}
        )


def _detect_bom_and_line_ending(head: bytes) -> tuple[bytes, str]:
    """Return the leading bytes that may hold a BOM, and the line ending that keeps chunks short."""
    return head[:_BOM_BYTES], (
        "\r" if head.count(b"\r") > 3 * head.count(b"\n") else "\n"
    )


def _split_path(path: str) -> list[str]:
    return _SCHEME_AND_HOST.sub("", path).rstrip("/").split("/")


def _decode_partition_value(name: str) -> str:
    """Build a SQL expression that extracts and decodes the value of the partition column ``name``.

    The value is percent-encoded twice: once in the directory name and again in the file URI.
    """
    value_expr = f"regexp_extract(file, {literal(f'.*/{re.escape(name)}=([^/]*)/')})"
    for _ in range(2):
        value_expr = (
            f"coalesce(try_url_decode(replace({value_expr}, '+', '%2B')), {value_expr})"
        )
    return f"nullif(regexp_replace({value_expr}, '^{_HIVE_NULL_PARTITION}$', ''), '')"
