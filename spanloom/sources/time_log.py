"""An append-only table that supports time range reads without scanning its full history.

Jobs that join events within a time window keep their history here instead of in a state store. No watermark is
needed to bound memory, so late-arriving rows are never dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName
from spanloom.sources.table import Commit, Snapshot, Table


class TimeRange(NamedTuple):
    """An inclusive time range in epoch microseconds."""

    first_us: int
    last_us: int

    def widened(self, margin_us: int) -> TimeRange:
        """Return the range extended by ``margin_us`` on both sides."""
        return TimeRange(self.first_us - margin_us, self.last_us + margin_us)

    def overlaps(self, other: TimeRange | None) -> bool:
        """Return whether this range overlaps ``other``."""
        return (
            other is not None
            and self.first_us <= other.last_us
            and other.first_us <= self.last_us
        )

    def holds(self, timestamp_col: str) -> Column:
        """Return a predicate that ``timestamp_col`` is in range, in a form that can be pushed down to Parquet."""
        return F.col(timestamp_col).between(
            *(F.timestamp_micros(F.lit(bound_us)) for bound_us in self)
        )

    def as_tag(self) -> str:
        """Serialize the range as a commit tag."""
        return f"{self.first_us}_{self.last_us}"


def get_time_range(
    df: DataFrame, first_us: ColumnOrName, last_us: ColumnOrName
) -> TimeRange | None:
    """Return the range from the minimum ``first_us`` to the maximum ``last_us``, or None if ``df`` is empty."""
    time_range = TimeRange(*df.agg(F.min(first_us), F.max(last_us)).first())
    return None if time_range.first_us is None else time_range


def period_of(commit: Commit) -> TimeRange | None:
    """Return the time range of a ``TimeIndexedTable`` commit, or None if it has no rows."""
    return TimeRange(*map(int, commit.tag.split("_"))) if commit.tag else None


class TimeIndexedTable(Table):
    """A table that stores the minimum and maximum of ``timestamp_col`` in each commit's name."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        timestamp_col: str,
        compression: str | None = None,
    ):
        super().__init__(spark, path, schema, compression=compression)
        self.time = timestamp_col

    def record(self, df: DataFrame, write_id: str) -> Commit:
        """Append the rows in a commit tagged with their time range, unless ``write_id`` is already committed."""
        if existing_commit := self.find(write_id):
            return existing_commit
        staging_dir = self.stage(df)
        time_range = get_time_range(
            self.read_staged(staging_dir),
            F.unix_micros(self.time),
            F.unix_micros(self.time),
        )
        return self.commit(
            staging_dir, write_id, tag=time_range.as_tag() if time_range else ""
        )

    def during(self, time_range: TimeRange) -> DataFrame:
        """Read the rows within ``time_range``, including the ``commit`` column."""
        commits = [
            commit
            for commit in self.history()
            if time_range.overlaps(period_of(commit))
        ]
        return self.scan(Snapshot(commits)).filter(time_range.holds(self.time))
