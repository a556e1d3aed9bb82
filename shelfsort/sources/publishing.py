"""Replace a plain table directory so that any failure leaves the old or the new version intact.

The new version is first staged in a hidden sibling directory. A small journal then commits the
swap, which takes two renames: moving the old version out and the new one in. If the writer crashes
between them, the journal points readers to the new version and lets the next writer complete the
swap. Previous versions stay in the hidden directory until the table's owner deletes them.

When two writes overlap, the slower one is rejected. This is an optimistic check, not a lock: two
simultaneous swaps can still race.
"""

from __future__ import annotations

import posixpath
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfsort.sources.filesystem import Storage

_REPLACED_PREFIX = "replaced-"


class ConcurrentWriteError(OSError):
    """Raised when publishing a table would overwrite another writer's changes."""


class VersionedTableDirectory:
    """The table at ``path`` together with its journal and its earlier versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._storage = spark, Storage(spark)
        self.path = self._storage.qualify(path)
        parent, name = posixpath.split(self.path)
        self._home = f"{parent.rstrip('/')}/.{name}.versions"
        self._journal = f"{self._home}/swap.json"

    def publish(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a new staging directory, then publish its output as the table."""
        with self.staged(write_fn):
            pass

    @contextmanager
    def staged(self, write_fn: Callable[[str], object]) -> Iterator[None]:
        """Like :meth:`publish`, but defer the swap until the context exits without an error.

        Raises:
            ConcurrentWriteError: If another writer has replaced the table in the meantime.
        """
        self.recover()
        base_version = self._swap()["version"]
        with self._storage.work_folder(
            self._home, "staged", keep_on="success"
        ) as staging_dir:
            write_fn(staging_dir)
            yield
            if self._swap()["version"] != base_version:
                raise ConcurrentWriteError(
                    f"Another writer has replaced {self.path} since this one began."
                )
        self._swap_in(posixpath.basename(staging_dir))

    def roll_back(self) -> None:
        """Swap the table with its previous version. A second call undoes the rollback."""
        self.recover()
        if not (previous_versions := self.earlier_versions()):
            raise FileNotFoundError(f"{self.path} has not replaced any table.")
        self._swap_in(posixpath.basename(previous_versions[-1]))

    def earlier_versions(self) -> list[str]:
        """Return the paths of the previous versions, oldest first."""
        names = (
            self._storage.sizes_in(self._home)
            if self._storage.is_folder(self._home)
            else ()
        )
        return [
            f"{self._home}/{name}"
            for name in sorted(names)
            if name.startswith(_REPLACED_PREFIX)
        ]

    def recover(self) -> None:
        """Complete a swap that was committed but interrupted. Each step is idempotent."""
        swap_state = self._swap()
        if swap_state["step"] == "retire":
            self._move(self.path, f"{self._home}/{swap_state['old']}")
            swap_state = self._record(swap_state | {"step": "install"})
        if swap_state["step"] == "install":
            self._move(f"{self._home}/{swap_state['new']}", self.path)
            self._record(swap_state | {"step": "done"})
            self._spark.catalog.refreshByPath(self.path)

    def locations(self) -> list[str]:
        """Return the paths that hold the full table, even after an interrupted swap. Read-only."""
        swap_state = self._swap()
        staging_dir = f"{self._home}/{swap_state.get('new')}"
        if swap_state["step"] == "done" or not self._storage.exists(staging_dir):
            return [self.path]
        if swap_state["step"] == "retire" or not self._storage.is_folder(self.path):
            return [staging_dir]
        parent_by_name = {
            name: parent
            for parent in (staging_dir, self.path)
            for name in self._storage.sizes_in(parent)
        }
        return [
            f"{parent}/{name}"
            for name, parent in parent_by_name.items()
            if name[0] not in "._"
        ]

    def _swap_in(self, dir_name: str) -> None:
        version = self._swap()["version"] + 1
        backup_name = f"{_REPLACED_PREFIX}{version:06d}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}"
        self._record(
            {"version": version, "step": "retire", "old": backup_name, "new": dir_name}
        )
        self.recover()

    def _swap(self) -> dict:
        return self._storage.read_json(self._journal) or {"version": 0, "step": "done"}

    def _record(self, swap_state: dict) -> dict:
        self._storage.write_json(self._journal, swap_state)
        return swap_state

    def _move(self, source: str, target: str) -> None:
        """Move a directory, resuming a partial move if needed.

        Object stores rename directories file by file, so some files may already be in ``target``.
        """
        if not self._storage.exists(source):
            return
        if not self._storage.is_folder(target):
            self._storage.rename(source, target)
            return
        for name in self._storage.sizes_in(source):
            self._storage.rename(f"{source}/{name}", f"{target}/{name}")
