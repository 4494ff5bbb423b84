"""The span table, partitioned into arrival-time blocks, with compaction and retention."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import arrival_us, attribute_bytes
from spanloom.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    floor_to,
    to_micros,
    utc_date,
)
from spanloom.operators.deliveries import count_deliveries, deduplicate_full_spans
from spanloom.plans.joins import lookup_join, estimate_row_bytes
from spanloom.plans.scratch import materialize
from spanloom.sources.table import SUPERSEDED_RETENTION, Snapshot, Table
from spanloom.sources.time_log import TimeRange, period_of
from spanloom.streaming.runner import Run

# Default block duration and file size limit.
BLOCK_PERIOD = timedelta(minutes=5)
BLOCK_BYTES = 1_000_000

# Blocks above this row count are split into hash buckets (lanes) and written by multiple tasks.
ROWS_PER_LANE = 250_000

# Parquet's default page is as large as an entire block file and is allocated again for every file.
_FILE_OPTIONS = {"parquet.page.size": 64 * 1024}

_PARTITION_COLUMNS = ("arrival_date", "arrival_hour", "block")
_BLOCK_START_SECONDS = "CAST(split_part(block, '_', 1) AS bigint)"
_BLOCK_SECONDS = "CAST(split_part(block, '_', 2) AS bigint)"


@dataclass(frozen=True)
class Upkeep:
    """Compaction and expiry interval, trace retention period, and grace period for superseded files."""

    every: timedelta = timedelta(hours=1)
    retention: timedelta | None = None
    grace: timedelta = SUPERSEDED_RETENTION


class SpanBlocks(Table):
    """Stores every delivery under ``arrival_date=<date>/arrival_hour=<hour>/block=<start>_<seconds>_<lane>_<file>``.

    A file rolls over once its uncompressed size exceeds ``max_file_bytes``. Lookups by time prune partitions, and
    because files are sorted by trace id, lookups by trace skip most files in a block. ``request_no`` identifies
    the request that contained the delivery, if known.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: timedelta = BLOCK_PERIOD,
        max_file_bytes: int = BLOCK_BYTES,
    ):
        schema = f"{schemas.SPAN_SCHEMA}, request_no bigint, arrival_date date, arrival_hour int, block string"
        super().__init__(spark, path, schema, _PARTITION_COLUMNS)
        self.period_us = to_micros(period)
        self.max_file_bytes = max_file_bytes
        is_whole_seconds = self.period_us > 0 and self.period_us % SECOND == 0
        if (
            not is_whole_seconds
            or (DAY if self.period_us % HOUR == 0 else HOUR) % self.period_us
        ):
            raise ValueError(
                "a block must be whole seconds that divide an hour, or whole hours that divide a day"
            )

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read deliveries with a ``block_start`` column. Filters on it or on ``arrival_date`` prune partitions."""
        return (
            super()
            .read(snapshot)
            .withColumn(
                "block_start", F.timestamp_seconds(F.expr(_BLOCK_START_SECONDS))
            )
        )

    def during(self, period: TimeRange) -> DataFrame:
        """Read deliveries that arrived within ``period``, pruning commits and blocks outside it."""
        snapshot = self.snapshot()
        commits = [
            commit
            for commit in snapshot.commits
            if not commit.tag or period.overlaps(period_of(commit))
        ]
        start_us = F.expr(_BLOCK_START_SECONDS) * SECOND
        length_us = F.expr(_BLOCK_SECONDS) * SECOND
        overlaps = (start_us <= period.last_us) & (
            start_us + length_us > period.first_us
        )
        return self.read(Snapshot(commits, snapshot.hidden)).filter(
            overlaps & period.holds("arrival_ts")
        )

    def covering(self, seconds: Sequence[int]) -> DataFrame:
        """Read the blocks starting at the given epoch seconds, or the hourly blocks they were compacted into."""
        hours = {second - second % 3600 for second in seconds}
        block_filter, hour_filter = (
            f"{_BLOCK_START_SECONDS} IN ({_to_sql_list(starts)})"
            for starts in (seconds, hours)
        )
        return self.read().filter(
            f"{block_filter} OR ({_BLOCK_SECONDS} = 3600 AND {hour_filter})"
        )

    def add(
        self, deliveries: DataFrame, write_id: str | None = None
    ) -> DataFrame | None:
        """Append the deliveries unchanged, after a single scan of their arrival times to size the blocks.

        Returns the ``count``, ``first_us`` and ``last_us`` of the rows added to each ``block``, or None
        if ``write_id`` has already been committed.
        """
        if self.find(write_id):
            return None
        if "request_no" not in deliveries.columns:
            deliveries = deliveries.withColumn("request_no", F.lit(None))
        rows = _assign_blocks(
            deliveries.select(*self.columns[: -len(_PARTITION_COLUMNS)]), self.period_us
        )
        aggregates = alias_columns(
            count=F.count("*"),
            first_us=F.min(arrival_us()),
            last_us=F.max(arrival_us()),
        )
        sizes = materialize(rows.groupBy("block").agg(*aggregates))
        row_count, *bounds = sizes.agg(
            F.sum("count"), F.min("first_us"), F.max("last_us")
        ).first()
        if row_count:
            partitioned = self._in_files(
                rows, None if row_count <= ROWS_PER_LANE else sizes
            )
            self.append(
                partitioned, write_id, _FILE_OPTIONS, TimeRange(*bounds).as_tag()
            )
        return sizes

    def follow(
        self, deliveries: DataFrame, run_config: Run, maintenance: Upkeep | None = None
    ) -> StreamingQuery:
        """Stream deliveries into the table. Late rows are written to the block for their own arrival time.

        With ``maintenance``, the job also runs compaction and expiry between batches, so it can delete files it wrote.
        """
        next_maintenance = datetime.now(timezone.utc)

        def write_batch(batch: DataFrame, write_id: str) -> None:
            nonlocal next_maintenance
            self.add(batch, write_id)
            if maintenance and (now := datetime.now(timezone.utc)) >= next_maintenance:
                self.compact(now, maintenance.grace)
                self.expire(maintenance.retention, maintenance.grace)
                next_maintenance = now + maintenance.every

        return run_config.start(deliveries, write_batch, cache=False)

    def compact(
        self, before: datetime | None = None, grace: timedelta = SUPERSEDED_RETENTION
    ) -> None:
        """Atomically compact each hour's small blocks into a single deduplicated block.

        Only hours ending at or before ``before`` are compacted, and hours without small blocks are not read.
        Superseded files are retained for ``grace`` so that running queries can finish; see ``delete_superseded``.
        """
        snapshot = self.snapshot()
        hour_expr = f"floor({_BLOCK_START_SECONDS} / 3600)"
        stored = super().read(snapshot).withColumn("hour", F.expr(hour_expr))
        group_cols = ["hour", "block"]
        is_small = F.expr(_BLOCK_SECONDS) < 3600
        uncompacted = stored.filter(is_small)
        if before is not None:
            uncompacted = uncompacted.filter(
                (F.expr(hour_expr) + 1) * 3600 <= before.timestamp()
            )
        counts = materialize(
            count_deliveries(_assign_blocks(uncompacted, HOUR), group_cols)
        )
        hours = sorted(row.hour for row in counts.select("hour").distinct().collect())
        if hours:
            partition_filter = f"{hour_expr} IN ({_to_sql_list(hours)})"
            hourly = _assign_blocks(stored.filter(partition_filter), HOUR)
            # Late rows must be counted together with their hour's existing compacted block.
            if not stored.filter(partition_filter).filter(~is_small).isEmpty():
                counts = materialize(count_deliveries(hourly, group_cols))
            spans = deduplicate_full_spans(
                hourly, group_cols, repeated=counts.dropna(subset="key_hash")
            ).drop("hour")
            # Safe to broadcast: one row per hour is no larger than the list of hours already in the plan.
            sizes = counts.groupBy("block").agg(F.sum("count").alias("count"))
            self.replace(
                snapshot,
                self._in_files(spans, sizes, fits=True),
                partition_filter,
                options=_FILE_OPTIONS,
            )
        self.delete_superseded(grace)

    def expire(
        self,
        retention: timedelta | None = None,
        grace: timedelta = SUPERSEDED_RETENTION,
    ) -> None:
        """Atomically delete traces whose rows all arrived more than ``retention`` before the table's latest arrival.

        A trace with any newer row is retained in full. Nothing expires if ``retention`` is None. Date partitions after
        the cutoff are not rewritten. ``delete_superseded`` handles files superseded more than ``grace`` ago.
        """
        if retention is not None:
            self._drop_traces(retention)
        self.delete_superseded(grace)

    def _drop_traces(self, retention: timedelta) -> None:
        snapshot = self.snapshot()
        stored = (
            super()
            .read(snapshot)
            .withColumn("block", F.substring_index("block", "_", 2))
        )
        latest_us = stored.agg(F.max(arrival_us())).first()[0]
        if latest_us is None:
            return
        cutoff_us = latest_us - to_micros(retention)
        traces = stored.groupBy("trace_id").agg(
            *alias_columns(first_us=F.min(arrival_us()), last_us=F.max(arrival_us()))
        )
        is_retained = F.col("last_us") >= cutoff_us
        old_traces = materialize(
            traces.filter(F.col("first_us") < cutoff_us).select(
                "trace_id", is_retained.alias("lives")
            )
        )
        if old_traces.filter(~F.col("lives")).isEmpty():
            return
        partition_filter = f"arrival_date <= date_from_unix_date({cutoff_us // DAY})"
        rows = lookup_join(
            stored.filter(partition_filter),
            old_traces.filter("lives"),
            ["trace_id"],
            "left",
            ["receipt_id"],
        )
        retained = rows.filter(F.col("lives") | (arrival_us() >= cutoff_us)).drop(
            "lives"
        )
        sizes = materialize(stored.filter(partition_filter).groupBy("block").count())
        self.replace(
            snapshot,
            self._in_files(retained, sizes),
            partition_filter,
            options=_FILE_OPTIONS,
        )

    def _in_files(
        self, rows: DataFrame, sizes: DataFrame | None, fits: bool | None = None
    ) -> DataFrame:
        """Hash-partition each block into lanes based on its ``count`` in ``sizes``, then number files by cumulative bytes.

        If ``sizes`` is None, the write is small and dominated by file and directory overhead, so repartition by hour.
        """
        lane_cols = [*_PARTITION_COLUMNS, "lane"]
        sort_cols = ["trace_id", "receipt_id"]
        row_bytes = (
            estimate_row_bytes(rows.drop("attributes", *_PARTITION_COLUMNS))
            + attribute_bytes()
        )
        if sizes is None:
            parallelism = self.spark.sparkContext.defaultParallelism
            bucketed = rows.withColumn("lane", F.lit(0)).repartition(
                parallelism, "arrival_date", "arrival_hour"
            )
        else:
            lane_counts = sizes.select(
                "block", F.ceil(F.col("count") / ROWS_PER_LANE).alias("lanes")
            )
            bucketed = lookup_join(
                rows, lane_counts, ["block"], "inner", ["receipt_id"], fits
            )
            bucketed = bucketed.withColumn(
                "lane", F.pmod(F.xxhash64("receipt_id"), F.col("lanes"))
            )
        preceding_window = (
            Window.partitionBy(*lane_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        file_no = floor_div(F.zeroifnull(F.col("bytes_before")), self.max_file_bytes)
        with_offsets = bucketed.withColumn(
            "bytes_before", F.sum(row_bytes).over(preceding_window)
        )
        with_file_ids = with_offsets.withColumn(
            "block", F.concat_ws("_", "block", "lane", file_no)
        )
        return with_file_ids.sortWithinPartitions(*_PARTITION_COLUMNS, *sort_cols)


def block_extent_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's distinct trace count and trace id range."""
    return alias_columns(
        trace_count=F.count_distinct("trace_id"),
        min_trace_id=F.min("trace_id"),
        max_trace_id=F.max("trace_id"),
    )


def _assign_blocks(deliveries: DataFrame, period_us: int) -> DataFrame:
    start_us = floor_to(arrival_us(), period_us)
    return deliveries.withColumns(
        {
            "arrival_date": utc_date(start_us),
            "arrival_hour": floor_div(F.pmod(start_us, F.lit(DAY)), HOUR).cast("int"),
            "block": F.concat_ws(
                "_", floor_div(start_us, SECOND), F.lit(period_us // SECOND)
            ),
        }
    )


def _to_sql_list(numbers: Iterable[int]) -> str:
    return ", ".join(map(str, numbers)) or "NULL"
