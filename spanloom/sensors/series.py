"""Time series operations on sensor readings: resampling and stuck-value detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.functions.times import floor_to, to_micros
from spanloom.plans.ordered import chunk_hot_keys
from spanloom.plans.scratch import materialize
from spanloom.sensors.metrics import METRICS, Metric

_SERIES_KEY = ("sensor_name", "metric")


def resample(
    ticks: DataFrame,
    step: timedelta = timedelta(seconds=2),
    max_gap: timedelta = timedelta(seconds=10),
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Resample each named sensor's metrics to multiples of ``step`` (``grid_ts``), omitting rows with no values.

    Out-of-range readings are ignored, and readings with the same timestamp are averaged. Values are linearly
    interpolated between points at most ``max_gap`` apart and are never extrapolated.
    """
    step_us = to_micros(step)
    at_us = F.col("at_us")
    prev_us = F.col("before.at_us")
    valid_values = {
        m.name: F.when(F.col(m.name).between(m.low, m.high), F.col(m.name))
        for m in metrics
    }
    grouped = ticks.distinct().withColumns(valid_values).groupBy("sensor_name", "ts")
    points = _unpivot_metrics(
        materialize(grouped.agg(*(F.avg(name).alias(name) for name in valid_values))),
        metrics,
    )
    points, series_window = chunk_hot_keys(points, _SERIES_KEY, ["at_us"])
    segments = series_window.max_before(points, F.struct("at_us", "reading"), "before")

    lower_bound_us = F.when(at_us - prev_us <= to_micros(max_gap), prev_us).otherwise(
        at_us - 1
    )
    first_us = floor_to(lower_bound_us, step_us) + step_us
    grid_us = F.col("grid_us")
    grid = F.explode(
        F.when(first_us <= at_us, F.sequence(first_us, at_us, F.lit(step_us)))
    )
    delta = (
        (F.col("reading") - F.col("before.reading"))
        * (grid_us - prev_us)
        / (at_us - prev_us)
    )
    interpolated = F.when(grid_us == at_us, F.col("reading")).otherwise(
        F.col("before.reading") + delta
    )
    metric_aggs = (
        F.max(F.when(F.col("metric") == name, interpolated)).alias(name)
        for name in valid_values
    )
    grid_points = segments.withColumn("grid_us", grid)
    return grid_points.groupBy(
        "sensor_name", F.timestamp_micros(grid_us).alias("grid_ts")
    ).agg(*metric_aggs)


def find_stuck_runs(
    ticks: DataFrame,
    min_readings: int = 15,
    max_gap: timedelta = timedelta(seconds=10),
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Find runs of at least ``min_readings`` identical readings per named sensor, with no gap over ``max_gap``.

    Null readings do not end a run. Duplicate ticks are adjacent once sorted, so deduplication needs no extra shuffle.
    """
    readings, series_window = chunk_hot_keys(
        _unpivot_metrics(ticks, metrics, "tick_id"), _SERIES_KEY, ["at_us", "tick_id"]
    )
    lagged = series_window.max_before(
        readings, F.struct("at_us", "tick_id", "reading"), "before"
    )
    lagged = lagged.filter(~F.col("tick_id").eqNullSafe(F.col("before.tick_id")))
    continues_run = F.expr(
        f"reading = before.reading AND at_us - before.at_us <= {to_micros(max_gap)}"
    )
    runs = series_window.max_before(
        lagged,
        F.when(~continues_run.eqNullSafe(True), F.struct("at_us", "tick_id")),
        "began",
    )
    run_start = F.when(continues_run, F.col("began")).otherwise(
        F.struct("at_us", "tick_id")
    )
    aggregations = alias_columns(
        readings=F.count("*"),
        first_ts=F.timestamp_micros(F.min("at_us")),
        last_ts=F.timestamp_micros(F.max("at_us")),
    )
    run_stats = runs.groupBy(
        *_SERIES_KEY, run_start["tick_id"].alias("first_tick_id"), "reading"
    ).agg(*aggregations)
    return run_stats.filter(F.col("readings") >= min_readings)


def _unpivot_metrics(
    ticks: DataFrame, metrics: Sequence[Metric], *extra_columns: str
) -> DataFrame:
    named_ticks = ticks.dropna(subset="sensor_name").withColumn(
        "at_us", F.unix_micros("ts")
    )
    readings = named_ticks.unpivot(
        ["sensor_name", "at_us", *extra_columns],
        [m.name for m in metrics],
        "metric",
        "reading",
    )
    return readings.dropna(subset="reading")
