"""Keyed tables for streaming upserts, where write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from spanloom.sources.table import COMMIT_COLUMN, Snapshot, Table

MAX_OPEN_COMMITS = 16

Merge = Callable[[GroupedData], DataFrame]


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Writes append only changes; reads merge each key's versions.

    By default the latest version is kept. ``merge`` overrides this with any associative aggregation that returns
    the table's columns, such as summing counters. Filters on key columns are pushed down to the file scan.

    Set ``rarely_updated`` if most keys have one version. Reads then aggregate only after the shuffle, since map-side
    aggregation would sort each task's input and find nothing to combine. A key has at most one version per commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Merge | None = None,
        partition_by: Sequence[str] = (),
        rarely_updated: bool = False,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self._merge = merge or self._newest
        self._rarely_updated = rarely_updated

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the current row for each key."""
        snapshot = snapshot or self.snapshot()
        df = self.scan(snapshot)
        if len(snapshot.commits) > 1:
            versions = df.repartition(*self.keys) if self._rarely_updated else df
            df = self._merge(versions.groupBy(*self.keys))
        return df.select(*self.columns)

    def upsert(self, changes: DataFrame, write_id: str | None = None) -> None:
        """Upsert ``changes`` (at most one row per key), unless ``write_id`` is already committed."""
        self.append(changes, write_id)
        self.fold()

    def fold(self, max_commits: int = MAX_OPEN_COMMITS) -> None:
        """Compact the most recent commits into one when the number of active commits exceeds ``max_commits``.

        An older commit is skipped while it is larger than all newer ones combined, so a row is rewritten only a
        logarithmic number of times.
        """
        commits = self.snapshot().commits
        if len(commits) <= max_commits:
            return
        sizes = [self.folder_of(commit).size() for commit in commits]
        start_index = 0
        while start_index < len(commits) - 2 and sizes[start_index] > sum(
            sizes[start_index + 1 :]
        ):
            start_index += 1
        to_compact = Snapshot(commits[start_index:])
        self.replace(to_compact, self.read(to_compact))
        self.delete_superseded()

    def _newest(self, versions: GroupedData) -> DataFrame:
        values = F.struct(*(name for name in self.columns if name not in self.keys))
        return versions.agg(F.max_by(values, COMMIT_COLUMN).alias("newest")).select(
            *self.keys, "newest.*"
        )
