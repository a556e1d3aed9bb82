"""A Parquet table written in numbered batches, each of which is committed atomically."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfsort.session import create_literal_df
from shelfsort.sources.filesystem import Storage, escape_glob


@dataclass(frozen=True)
class BatchTable:
    """A directory of batches with a manifest of the committed ones. Supports a single writer.

    Data is written first and the manifest replaced last, so an interrupted write leaves the table
    unchanged. With ``merge``, writes are merge-on-read upserts: each stores only its own rows, and
    reads merge them with the rest by key. The table is compacted every ``compact_after`` batches to
    keep reads fast. Superseded directories are not deleted, so read it only through this class.

    Attributes:
        folder: The table's root directory.
        schema: The table schema as a DDL string.
        merge: Reduces rows with the same key to one; must also accept already merged rows.
        indexed_by: An integer expression whose min and max per batch are stored in the manifest.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 16
    indexed_by: str | None = None

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id <= self._manifest()["last_batch"]

    def tags(self) -> list[str]:
        """Return the tags of all committed batches."""
        return self._manifest()["tags"]

    def read(self, predicate: str = "true") -> DataFrame:
        """Read the current snapshot. ``predicate`` runs before merging, so it may only use keys."""
        return self._read(self._manifest()["parts"], predicate)

    def read_within(
        self, ranges: Sequence[tuple[int, int]], predicate: str = "true"
    ) -> DataFrame:
        """Like :meth:`read`, but skip batches whose index range overlaps none of ``ranges``."""
        manifest = self._manifest()

        def overlaps(part: str) -> bool:
            low, high = manifest["ranges"].get(part, (-math.inf, math.inf))
            return low is not None and any(
                low <= end and start <= high for start, end in ranges
            )

        return self._read(list(filter(overlaps, manifest["parts"])), predicate)

    def write(
        self, df: DataFrame, batch_id: int | None = None, tags: Sequence[str] = ()
    ) -> None:
        """Append ``df`` as ``batch_id`` (default: the next batch), unless already committed."""
        manifest = self._manifest()
        parts = self._commit(manifest, df, batch_id, manifest["parts"], tags)
        if self.merge and len(parts) > self.compact_after:
            self.compact()

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Like :meth:`write`, but overwrite the table. ``df`` may be derived from the table."""
        self._commit(self._manifest(), df, batch_id, [], ())

    def compact(self) -> None:
        """Replace all existing parts with a single part that holds the merged state."""
        manifest = self._manifest()
        if len(manifest["parts"]) > 1:
            part = self._write_part(self.read(), f"merged-{manifest['last_batch']}")
            Storage(self.spark).write_json(
                self._manifest_path, manifest | {"parts": [part]}
            )

    def _read(self, parts: list[str], predicate: str) -> DataFrame:
        if not parts:
            return create_literal_df(self.spark, [], self.schema)
        paths = (escape_glob(f"{self.folder}/{part}") for part in parts)
        df = self.spark.read.schema(self.schema).parquet(*paths).filter(predicate)
        return self.merge(df).selectExpr(*df.columns) if self.merge else df

    def _commit(
        self,
        manifest: dict,
        df: DataFrame,
        batch_id: int | None,
        retained_parts: list[str],
        tags: Sequence[str],
    ) -> list[str]:
        batch_id = manifest["last_batch"] + 1 if batch_id is None else batch_id
        if batch_id <= manifest["last_batch"]:
            return manifest["parts"]
        stats, ranges = Observation(), manifest["ranges"]
        if index := self.indexed_by:
            df = df.observe(
                stats, F.expr(f"min({index}) low"), F.expr(f"max({index}) high")
            )
        parts = [*retained_parts, self._write_part(df, f"batch-{batch_id}")]
        if index:
            ranges = ranges | {parts[-1]: [stats.get["low"], stats.get["high"]]}
        new_manifest = {
            "last_batch": batch_id,
            "parts": parts,
            "tags": [*manifest["tags"], *tags],
        }
        Storage(self.spark).write_json(
            self._manifest_path, new_manifest | {"ranges": ranges}
        )
        return parts

    def _write_part(self, df: DataFrame, prefix: str) -> str:
        """Write to a unique directory, so a retry never collides with a failed attempt's files."""
        part = f"{prefix}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.folder}/{part}")
        return part

    def _manifest(self) -> dict:
        stored = Storage(self.spark).read_json(self._manifest_path)
        return {"last_batch": -1, "parts": [], "tags": [], "ranges": {}} | (
            stored or {}
        )

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/_manifest.json"
