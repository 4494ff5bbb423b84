"""Span timings and per-operation baselines shared by the trace models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName
from spanloom.functions.spans import failed, service
from spanloom.operators.deliveries import (
    find_hot_parent_keys,
    deduplicate_spans,
    is_message_consumption,
    wait_us,
    with_parent,
)
from spanloom.plans.percentiles import exact_percentiles

OPERATION_KEY = ("service_name", "span_name")
MEASURES = ("duration", "wait")

# Levels are log-scale buckets 5% apart, so fewer than 900 cover all 64-bit durations.
LEVELS_PER_E_FOLD = 20


def clamped_log1p(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)``, clamping negative inputs to 0. Durations and counts vary multiplicatively."""
    return F.log1p(F.greatest(value, F.lit(0)))


def level(column_name: str) -> Column:
    """Discretize ``clamped_log1p`` into integer buckets for exact histograms, preserving nulls."""
    return F.when(
        F.col(column_name).isNotNull(),
        F.floor(clamped_log1p(column_name) * LEVELS_PER_E_FOLD),
    )


def compute_span_timings(deliveries: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return each span's operation, ``kind``, timings and ``failed`` flag, plus queue ``wait_us`` for consumers."""
    spans = deduplicate_spans(
        deliveries,
        "parent_span_id",
        service(),
        "span_name",
        "kind",
        "start_us",
        "duration_us",
        failed(),
        *columns,
    )
    joined = with_parent(
        spans,
        spans,
        ["kind", "start_us", "duration_us"],
        find_hot_parent_keys(deliveries),
        "left",
    )
    return joined.withColumn(
        "wait_us", F.when(is_message_consumption(), wait_us())
    ).drop("parent", "parent_span_id")


def compute_baseline_levels(
    timings: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute per-operation percentiles of each measure's level, as ``usual_duration`` and ``usual_wait``."""
    levels = timings.select(
        *OPERATION_KEY, *(level(f"{measure}_us").alias(measure) for measure in MEASURES)
    )
    unpivoted = levels.unpivot(
        list(OPERATION_KEY), list(MEASURES), "measure", "level"
    ).dropna(subset="level")
    baselines = exact_percentiles(
        unpivoted, [*OPERATION_KEY, "measure"], "level", percentiles, sums={}
    )
    return baselines.groupBy(*OPERATION_KEY).agg(
        *(
            F.max(F.when(F.col("measure") == name, F.struct(*percentiles))).alias(
                f"usual_{name}"
            )
            for name in MEASURES
        )
    )
