"""Incremental sessionization that corrects existing sessions when late events arrive.

Spark's session windows shuffle each key to a single task and must drop rows behind the watermark. This table stores
only session bounds, so a late event simply reopens, extends or merges the adjacent sessions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.plans.sessions import merge_sessions
from spanloom.sources.folder import Folder
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.table import Snapshot
from spanloom.sources.time_log import TimeRange

OPEN = "open"
CLOSED = "closed"
ABSORBED = "absorbed"


class SessionTable(KeyedTable):
    """One row per session: its key, ``first_us``, ``last_us``, number of ``events`` and ``status``."""

    def __init__(self, spark: SparkSession, path: str, key: str, gap_us: int):
        schema = f"{key} string, first_us bigint, last_us bigint, events bigint, status string"
        super().__init__(spark, path, schema, keys=[key, "first_us", "last_us"])
        self.key = key
        self.gap_us = gap_us

    def stage(
        self, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> Folder:
        """Stage rows sorted by end time, so that reads of recent sessions can skip older row groups."""
        return super().stage(df.sortWithinPartitions("last_us"), options)

    def sessions(self) -> DataFrame:
        """Return the current sessions, excluding those superseded by an extended or merged session."""
        return self.read().filter(F.col("status") != ABSORBED)

    def open_sessions(self) -> DataFrame:
        """Return the sessions that have not timed out. Every commit rewrites them all, so only the latest is read."""
        return self.read(Snapshot(self.snapshot().commits[-1:])).filter(
            F.col("status") == OPEN
        )

    def changes(self, intervals: DataFrame, batch_range: TimeRange) -> DataFrame:
        """Return the rows to upsert for new events, all of which must fall within ``batch_range``.

        A session closes once the batch's latest event is more than the gap past its end. Closed sessions are
        read only if they are within the gap of ``batch_range``, so the cost does not grow with the table's history.
        """
        status = F.when(
            F.col("last_us") < batch_range.last_us - self.gap_us, CLOSED
        ).otherwise(OPEN)
        if not self.history():
            return merge_sessions(intervals, self.key, self.gap_us).withColumn(
                "status", status
            )

        scan_range = batch_range.widened(self.gap_us)
        overlapping = self.read().filter(
            (F.col("last_us") >= scan_range.first_us)
            & (F.col("first_us") <= scan_range.last_us)
        )
        closed_candidates = overlapping.filter(F.col("status") == CLOSED).join(
            intervals.select(self.key).distinct(), self.key, "left_semi"
        )
        existing = closed_candidates.unionByName(self.open_sessions()).drop("status")
        merged = merge_sessions(intervals.unionByName(existing), self.key, self.gap_us)
        updated = merged.join(
            closed_candidates, [*self.keys, "events"], "left_anti"
        ).withColumn("status", status)
        superseded = existing.join(merged, self.keys, "left_anti").withColumn(
            "status", F.lit(ABSORBED)
        )
        return updated.unionByName(superseded)
