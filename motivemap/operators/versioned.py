"""Parquet tables that are updated by versioned commits instead of being overwritten in place."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from motivemap.errors import MissingTableError
from motivemap.operators.joins import split_by_keys
from motivemap.sources.sinks import is_write_complete
from motivemap.sources.storage import list_child_names

_COMMIT_NAME = re.compile(r"(\d+)-(snapshot|changes)")


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a directory of commits, each a full snapshot or a delta.

    Reads combine the latest snapshot with all later deltas, using ``merge`` to reduce them to one
    row per ``key``. A commit's cost is proportional to its changes, and only one commit in
    ``snapshot_every`` rewrites the table. Completed commits are immutable: a crash can't corrupt
    the table, and replaying a version, as a stream does after a restart, is a no-op.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 16

    def commit(self, version: int, changes: DataFrame) -> None:
        """Upsert ``changes``, which must have at most one row per key."""
        commit_paths = self._parts(before=version)
        if not commit_paths:
            self.replace(version, changes)
        elif len(commit_paths) < self.snapshot_every:
            self._write(version, "changes", changes)
        else:
            existing = self.spark.read.schema(changes.schema).parquet(*commit_paths)
            self.replace(version, self.merge(existing.union(changes)))

    def replace(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot. It may be derived from earlier versions of the table."""
        self._write(version, "snapshot", df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just ``before`` a given version."""
        commit_paths = self._parts(before)
        if not commit_paths:
            raise MissingTableError(f"Nothing has been committed to {self.path} yet.")
        snapshot = self.spark.read.parquet(commit_paths.pop())
        if not commit_paths:
            return snapshot
        changes = self.spark.read.schema(snapshot.schema).parquet(*commit_paths)
        matched, unmatched = split_by_keys(snapshot, changes, self.key)
        return unmatched.unionByName(self.merge(matched.union(changes)))

    def read_around(self, df: DataFrame, before: int) -> DataFrame:
        """Read the rows committed ``before`` a version that match the keys in ``df``.

        The result may include other keys too. ``df`` must have the table's schema and should be
        checkpointed.
        """
        existing = self.spark.read.schema(df.schema).parquet(*self._parts(before))
        return self.merge(split_by_keys(existing, df, self.key)[0])

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the highest committed version, optionally ``before`` a given one, or None."""
        return next((version for version, _ in self._finished(before)), None)

    def _parts(self, before: int | None) -> list[str]:
        """List the table's commit paths, newest first and ending with the latest snapshot."""
        commit_paths = []
        for _, commit_path in self._finished(before):
            commit_paths.append(commit_path)
            if commit_path.endswith("snapshot"):
                break
        return commit_paths

    def _finished(self, before: int | None) -> Iterator[tuple[int, str]]:
        for name in sorted(list_child_names(self.spark, self.path), reverse=True):
            name_match = _COMMIT_NAME.fullmatch(name)
            commit_path = f"{self.path}/{name}"
            is_eligible = name_match and (before is None or int(name_match[1]) < before)
            if is_eligible and is_write_complete(self.spark, commit_path):
                yield int(name_match[1]), commit_path

    def _write(self, version: int, commit_type: str, df: DataFrame) -> None:
        commit_path = f"{self.path}/{version:012d}-{commit_type}"
        if not is_write_complete(self.spark, commit_path):
            df.write.parquet(commit_path, mode="overwrite")
