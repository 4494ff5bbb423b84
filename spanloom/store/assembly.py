"""Assemble incoming spans into trace fragments.

Traces have no end marker, so a trace is considered complete once no span has arrived for an idle timeout.
The spans received up to that point form a fragment; later spans start a new one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import arrival_us, end_us, failed
from spanloom.functions.times import SECOND, floor_div, to_micros
from spanloom.operators.deliveries import deduplicate_spans, trace_extent_aggregates
from spanloom.plans.joins import HotKeys, salted_join, split_by_candidate_keys
from spanloom.plans.layout import repartition_for_parallelism
from spanloom.plans.sessions import as_intervals, aggregate_slots_with_gaps
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.table import Snapshot, Table
from spanloom.sources.time_log import TimeRange, TimeIndexedTable, period_of
from spanloom.streaming.runner import Run
from spanloom.streaming.session_table import CLOSED, SessionTable

# Default idle timeout after which a trace is considered complete.
IDLE_PERIOD = timedelta(seconds=10)

# Fragments with at most this many deliveries count distinct span ids with collect_set, which avoids a shuffle.
SMALL_FRAGMENT = 10_000

_SLOT_KEY = ("trace_id", "slot")

FRAGMENT_KEY = ("trace_id", "first_us", "last_us", "events")
FRAGMENT_SUMMARY_SCHEMA = """
    trace_id string, first_us bigint, last_us bigint, events bigint, span_count bigint, start_us bigint, end_us bigint
"""

MERGED_TRACE_SCHEMA = """
    trace_id string, fragments bigint, span_count bigint, repeats_removed bigint,
    start_us bigint, duration_us bigint, error_spans bigint, service_count bigint
"""


class ClosingFragments(NamedTuple):
    """Deliveries of closing fragments, both as stored and joined to their bounds (``bounded``, which needs a shuffle)."""

    deliveries: DataFrame
    bounded: DataFrame
    period: TimeRange


class TraceAssembler:
    """Tracks fragment bounds and passes each fragment's deliveries to ``emit`` when it closes.

    Pending spans are buffered in storage, and ``stored`` reads them by time range. Large fragments are never collected
    into one row, so trace size is unlimited. If a late row changes a closed fragment, it closes again with new bounds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stored: Callable[[TimeRange], DataFrame],
        emit: Callable[[ClosingFragments, str], None],
        idle: timedelta = IDLE_PERIOD,
    ):
        self.fragments = SessionTable(
            spark, f"{path}/fragment_bounds", "trace_id", to_micros(idle)
        )
        self._stored, self._emit = stored, emit

    def add(
        self, deliveries: DataFrame, period: TimeRange | None, write_id: str
    ) -> None:
        """Process an already stored batch that arrived in ``period`` and emit the fragments that timed out by its end."""
        if period is not None and not self.fragments.find(write_id):
            self._apply(
                self.fragments.changes(
                    as_intervals(deliveries, "trace_id", arrival_us()), period
                ),
                write_id,
            )

    def flush(self) -> None:
        """Emit all open fragments. Call this after the stream has terminated cleanly."""
        open_fragments = self.fragments.open_sessions()
        if not open_fragments.isEmpty():
            self._apply(
                open_fragments.withColumn("status", F.lit(CLOSED)),
                f"flush-{len(self.fragments.history())}",
            )

    def closed_fragments(self) -> DataFrame:
        """Return the bounds of fragments that have been emitted and not reopened."""
        return (
            self.fragments.sessions().filter(F.col("status") == CLOSED).drop("status")
        )

    def with_bounds(
        self, deliveries: DataFrame, fragments: DataFrame, hot: HotKeys | None = None
    ) -> DataFrame:
        """Inner-join deliveries to the given fragments, adding the fragment columns.

        Slots are time buckets as wide as the idle timeout. Fragments of a trace never share one, so this is an equi-join.
        """
        arrivals, fragment_slots = self._in_slots(deliveries, fragments)
        return salted_join(
            arrivals, fragment_slots, _SLOT_KEY, "inner", ["receipt_id"], hot
        ).drop("slot")

    def _members(
        self, deliveries: DataFrame, fragments: DataFrame, hot: HotKeys | None
    ) -> DataFrame:
        """Filter deliveries to the given fragments, shuffling only rows whose slot may belong to another fragment."""
        arrivals, fragment_slots = self._in_slots(deliveries, fragments)
        unmatched_slots = (
            arrivals.groupBy(*_SLOT_KEY)
            .count()
            .join(fragment_slots, list(_SLOT_KEY), "left")
            .filter("events IS NULL")
        )
        ambiguous, matched = split_by_candidate_keys(
            arrivals,
            _SLOT_KEY,
            unmatched_slots.select(F.xxhash64(*_SLOT_KEY).alias("key_hash")),
        )
        confirmed = salted_join(
            ambiguous, fragment_slots, _SLOT_KEY, "left_semi", ["receipt_id"], hot
        )
        return matched.unionByName(confirmed).drop("slot")

    def _in_slots(
        self, deliveries: DataFrame, fragments: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        idle_us = self.fragments.gap_us
        slots = F.sequence(
            floor_div("first_us", idle_us), floor_div("last_us", idle_us)
        )
        arrivals = deliveries.withColumn("slot", floor_div(arrival_us(), idle_us))
        return arrivals, fragments.withColumn("slot", F.explode(slots))

    def _apply(self, changes: DataFrame, write_id: str) -> None:
        """Emit closing fragments, committing their bounds last so a replay after a failure yields the same fragments."""
        staged = self.fragments.stage(changes)
        closing = (
            self.fragments.read_staged(staged)
            .filter(F.col("status") == CLOSED)
            .drop("status")
        )
        *bounds, max_events = closing.agg(
            F.min("first_us"), F.max("last_us"), F.max("events")
        ).first()
        if max_events:
            period = TimeRange(*bounds)
            hot_keys = HotKeys.none_within(max_events)
            stored = self._stored(period)
            deliveries = self._members(stored, closing, hot_keys)
            bounded = self.with_bounds(stored, closing, hot_keys)
            self._emit(ClosingFragments(deliveries, bounded, period), write_id)
        self.fragments.commit(staged, write_id)
        self.fragments.fold()


class TraceFragments:
    """Stores the spans and a summary of each closed fragment.

    When late rows update a fragment, it gets a new summary, but only its new spans are written.
    """

    def __init__(self, spark: SparkSession, path: str, idle: timedelta = IDLE_PERIOD):
        self._arrivals = TimeIndexedTable(
            spark, f"{path}/arrivals", schemas.SPAN_SCHEMA, "arrival_ts", "zstd"
        )
        self._assembler = TraceAssembler(
            spark, path, self._arrivals.during, self._write, idle
        )
        self.written = TimeIndexedTable(
            spark, f"{path}/fragment_spans", schemas.SPAN_SCHEMA, "arrival_ts", "zstd"
        )
        self._summaries = KeyedTable(
            spark, f"{path}/fragment_summaries", FRAGMENT_SUMMARY_SCHEMA, FRAGMENT_KEY
        )

    def add(self, deliveries: DataFrame, write_id: str) -> None:
        """Ingest a batch and write the fragments that timed out by its end."""
        commit = self._arrivals.record(
            repartition_for_parallelism(deliveries), write_id
        )
        self._assembler.add(
            self._arrivals.read(Snapshot([commit])), period_of(commit), write_id
        )

    def follow(self, deliveries: DataFrame, run_config: Run) -> StreamingQuery:
        """Start a streaming query that assembles deliveries into fragments."""
        return run_config.start(deliveries, self.add, cache=False)

    def flush(self) -> None:
        """Write all open fragments. Call this after the stream has terminated cleanly."""
        self._assembler.flush()

    def summaries(self) -> DataFrame:
        """Return one summary row per closed fragment."""
        arrival_cols = alias_columns(
            first_arrival_ts=F.timestamp_micros("first_us"),
            last_arrival_ts=F.timestamp_micros("last_us"),
            deliveries=F.col("events"),
        )
        current = self._summaries.read().join(
            self._assembler.closed_fragments(), list(FRAGMENT_KEY), "left_semi"
        )
        return current.select(
            "trace_id", *arrival_cols, "span_count", "start_us", "end_us"
        )

    def spans(self) -> DataFrame:
        """Return the deliveries of closed fragments, each with its fragment's ``first_arrival_ts``."""
        bounded = self._assembler.with_bounds(
            self.written.read(), self._assembler.closed_fragments()
        )
        return bounded.select(
            *self.written.columns,
            F.timestamp_micros("first_us").alias("first_arrival_ts"),
        )

    def _write(self, closing: ClosingFragments, write_id: str) -> None:
        def summarize(condition: Column, span_count: Column) -> DataFrame:
            aggregates = alias_columns(
                span_count=span_count,
                start_us=F.min("start_us"),
                end_us=F.max(end_us()),
            )
            return (
                closing.bounded.filter(condition)
                .groupBy(*FRAGMENT_KEY)
                .agg(*aggregates)
            )

        new_rows = closing.deliveries.join(
            self.written.during(closing.period), list(schemas.DELIVERY_KEY), "left_anti"
        )
        self.written.append(new_rows, write_id, tag=closing.period.as_tag())
        is_small = F.col("events") <= SMALL_FRAGMENT
        small_summaries = summarize(is_small, F.array_size(F.collect_set("span_id")))
        self._summaries.upsert(
            small_summaries.unionByName(
                summarize(~is_small, F.count_distinct("span_id"))
            ),
            write_id,
        )


class MergedTraces:
    """Traces merged from all their fragments: ``spans`` holds deduplicated spans and ``traces`` one row per trace."""

    def __init__(self, spark: SparkSession, path: str):
        self.spans = Table(spark, f"{path}/spans", schemas.SPAN_SCHEMA)
        self.traces = Table(spark, f"{path}/traces", MERGED_TRACE_SCHEMA)

    def rebuild(self, deliveries: DataFrame, idle: timedelta = IDLE_PERIOD) -> None:
        """Merge the deliveries into complete traces and overwrite both tables."""
        self.spans.replace(self.spans.snapshot(), deduplicate_spans(deliveries))
        idle_us = to_micros(idle)
        slots = aggregate_slots_with_gaps(
            as_intervals(deliveries, "trace_id", arrival_us()), "trace_id", idle_us
        )
        arrival_stats = slots.groupBy("trace_id").agg(
            *alias_columns(
                fragments=F.count_if(F.col("pause_us") > idle_us) + 1,
                deliveries=F.sum("events"),
            )
        )
        aggregates = alias_columns(
            start_us=F.min("start_us"),
            error_spans=F.count_if(failed()),
            service_count=F.count_distinct("service_name"),
        )
        traces = (
            self.spans.read()
            .groupBy("trace_id")
            .agg(*trace_extent_aggregates(), *aggregates)
            .join(arrival_stats, "trace_id")
        )
        duplicate_count = F.col("deliveries") - F.col("span_count")
        self.traces.replace(
            self.traces.snapshot(),
            traces.withColumn("repeats_removed", duplicate_count),
        )


def sweep_idle_periods(
    deliveries: DataFrame, seconds: tuple[int, ...] = (1, 5, 10, 30, 60, 300)
) -> DataFrame:
    """Count the fragments, split traces and rows outside a trace's first fragment for each candidate idle timeout.

    Gaps are computed once, using the shortest timeout, and all candidates are evaluated in a single aggregation.
    """
    events = as_intervals(deliveries, "trace_id", arrival_us())
    preceding_window = (
        Window.partitionBy("trace_id")
        .orderBy("first_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slots = aggregate_slots_with_gaps(
        events, "trace_id", min(seconds) * SECOND
    ).withColumn(
        "longest_before_us", F.zeroifnull(F.max("pause_us").over(preceding_window))
    )
    gap_us = F.col("pause_us")
    is_first = F.col("pause_us").isNull()

    def build_metrics(idle_seconds: int) -> Column:
        is_split = gap_us > idle_seconds * SECOND
        was_split = F.col("longest_before_us") > idle_seconds * SECOND
        counts = alias_columns(
            idle_seconds=F.lit(idle_seconds),
            traces=F.count_if(is_first),
            fragments=F.count_if(is_first | is_split),
            split_traces=F.count_if(is_split & ~was_split),
            straggler_rows=F.zeroifnull(
                F.sum(F.when(is_split | was_split, F.col("events")))
            ),
        )
        return F.struct(*counts)

    return slots.agg(F.array(*map(build_metrics, seconds)).alias("outcomes")).select(
        F.inline("outcomes")
    )
