"""Sessionization: split each key's events into sessions wherever inactivity exceeds a given gap.

Events are first aggregated into time slots as wide as the gap, so all events in a slot share a session. The per-key
window then processes one row per slot, at most 8,640 a day for a 10-second gap, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom.functions.times import floor_to


def as_intervals(events: DataFrame, key: str, time_us: Column) -> DataFrame:
    """Convert each event to a zero-length interval with ``key``, ``first_us``, ``last_us`` and ``events``."""
    event_count = F.lit(1).cast("bigint")
    return events.select(
        key,
        time_us.alias("first_us"),
        time_us.alias("last_us"),
        event_count.alias("events"),
    )


def aggregate_slots_with_gaps(
    intervals: DataFrame, key: str, slot_us: int
) -> DataFrame:
    """Return one interval per key and slot, with ``pause_us`` since the key's previous event (null if none)."""
    slots = (
        intervals.groupBy(key, floor_to("first_us", slot_us).alias("_slot"))
        .agg(*_interval_aggregates())
        .drop("_slot")
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("first_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slots.withColumn(
        "pause_us", F.col("first_us") - F.max("last_us").over(preceding_window)
    )


def merge_sessions(intervals: DataFrame, key: str, gap_us: int) -> DataFrame:
    """Merge events or existing sessions into sessions. A gap of exactly ``gap_us`` does not start a new session."""
    running_window = (
        Window.partitionBy(key)
        .orderBy("first_us")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    session_no = F.count_if(F.col("pause_us") > gap_us).over(running_window)
    sessionized = aggregate_slots_with_gaps(intervals, key, gap_us).withColumn(
        "_session", session_no
    )
    return (
        sessionized.groupBy(key, "_session")
        .agg(*_interval_aggregates())
        .drop("_session")
    )


def _interval_aggregates() -> list[Column]:
    return [
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("events").alias("events"),
    ]
