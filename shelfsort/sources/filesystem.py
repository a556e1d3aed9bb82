"""Small-file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Literal

import pyarrow.fs
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow file system and path, for tasks without JVM access."""
    scheme, authority, path = re.fullmatch(
        "(?s)([^:]+):(?://([^/]*))?/(.*)", uri
    ).groups()
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
    return fs, f"{base_path.rstrip('/')}/{path}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """File access to local, HDFS and object store paths via the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._conf = self._context._jsc.hadoopConfiguration()
        self._path = self._hadoop_class("Path")

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def pattern(self, path: str) -> str:
        """Return a glob for Spark's readers, escaping an existing path like ``export[1].csv``."""
        escaped = escape_glob(path)
        return escaped if escaped == path or self.exists(path) else path

    def matches_any(self, path: str) -> bool:
        """Return whether ``path`` exists or is a glob with at least one match."""
        fs, hadoop_path = self._locate(self.pattern(path))
        return bool(fs.globStatus(hadoop_path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def sizes_in(self, folder: str) -> dict[str, int]:
        """Map the name of each direct child of ``folder`` to its size in bytes."""
        fs, hadoop_path = self._locate(folder)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in fs.listStatus(hadoop_path)
        }

    @contextmanager
    def work_folder(
        self,
        parent: str,
        prefix: str,
        keep_on: Literal["success", "failure"] | None = None,
    ) -> Iterator[str]:
        """Yield a temporary path in ``parent``, deleted unless the outcome matches ``keep_on``."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
        outcome = "failure"
        try:
            yield folder
            outcome = "success"
        finally:
            if outcome != keep_on:
                fs, hadoop_path = self._locate(folder)
                fs.delete(hadoop_path, True)

    def rename(self, path: str, target: str) -> None:
        """Move a file to ``target``, overwriting any file there, or a directory to a new path."""
        fs, hadoop_path = self._locate(path)
        if not fs.rename(hadoop_path, self._path(target)):
            # HDFS rejects an existing target unless the OVERWRITE option is set.
            rename_enum = self._hadoop_class("Options$Rename")
            options = self._context._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            self._hadoop_class("FileUtil").rename(
                fs, hadoop_path, self._path(target), options
            )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"There is no file {path}.")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def read_head(self, path: str, size: int) -> bytes:
        """Read the first ``size`` bytes of a file, decompressing if its suffix matches a codec."""
        fs, hadoop_path = self._locate(path)
        codec_factory = (
            self._context._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = codec_factory(self._conf).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        try:
            return json.loads(self.read_text(path))
        except FileNotFoundError:
            return None

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial file."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)

    def write_json(self, path: str, record: Any) -> None:
        """Write ``record`` as a single JSON file."""
        self.write_bytes(path, json.dumps(record, indent=2).encode("utf-8"))

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{name}")

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        # Hadoop keeps a checksum file next to each local file and cannot rename both atomically.
        is_local = fs.getUri().getScheme() == "file"
        return (fs.getRawFileSystem() if is_local else fs), hadoop_path
