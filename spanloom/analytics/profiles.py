"""Trace profiling: self time, critical paths and the aggregated call tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import failed, service
from spanloom.functions.times import SECOND, floor_to
from spanloom.operators.deliveries import (
    PARENT_KEY,
    find_hot_parent_keys,
    deduplicate_spans,
    with_parent,
)
from spanloom.operators.forest import Forest
from spanloom.plans.joins import HotKeys
from spanloom.plans.ordered import ChunkedOrder

CHILD_BUCKET_US = 10 * SECOND


def self_times(deliveries: DataFrame) -> DataFrame:
    """Split each span's duration into ``covered_us``, overlapped by at least one child, and the remaining ``self_us``.

    Children are scanned by start time, each adding only the time past the latest end of the earlier children. Children
    of hot parent keys are scanned in time buckets, and only those rows incur the extra shuffles this requires.
    """
    clamped_duration_us = F.greatest("duration_us", F.lit(0))
    spans = deduplicate_spans(
        deliveries,
        "parent_span_id",
        "start_us",
        (F.col("start_us") + clamped_duration_us).alias("end_us"),
    )
    children = spans.filter("parent_span_id != span_id")
    hot_keys = find_hot_parent_keys(deliveries)
    join_keys = list(schemas.SPAN_KEY)
    has_hot_parent = hot_keys.contains(PARENT_KEY)
    coverage_cols = ["child_count", "covered_us"]
    # Null out hot keys: a filter would propagate to the parent side of the join, which would then need its own shuffle.
    non_hot_children = (
        children.withColumn(
            "parent_span_id", F.when(~has_hot_parent, F.col("parent_span_id"))
        )
        if hot_keys
        else children
    )
    coverage = spans.join(
        _compute_child_coverage(non_hot_children, spans, HotKeys({})), join_keys, "left"
    )
    if hot_keys:
        hot_coverage = _compute_child_coverage(
            children.filter(has_hot_parent),
            spans.filter(hot_keys.contains(join_keys)),
            hot_keys,
        )
        combined = coverage.join(
            hot_coverage.select(*join_keys, F.struct(*coverage_cols).alias("crowd")),
            join_keys,
            "left",
        )
        coverage = combined.withColumns(
            {name: F.coalesce(name, f"crowd.{name}") for name in coverage_cols}
        )
    self_us = F.col("end_us") - F.col("start_us") - F.col("covered_us")
    return coverage.fillna(0, coverage_cols).select(
        *join_keys, *coverage_cols, self_us.alias("self_us")
    )


def critical_paths(deliveries: DataFrame) -> DataFrame:
    """Return the path from each trace's last-ending span up to its root, with each span's latency contribution.

    Each step contributes the time until the next step starts; the last step contributes its own duration.
    """

    def latest_end_sort_key(span: Column) -> Column:
        negated_end_us = -(span["start_us"] + span["duration_us"])
        return F.when(
            span["depth"].isNotNull(),
            F.struct(*alias_columns(earliness=negated_end_us, span_id=span["span_id"])),
        )

    forest = Forest.of(deliveries, "span_name", "start_us", "duration_us").with_depth()
    forest = forest.with_trace_min("last", latest_end_sort_key)
    path_spans = forest.above_marks(
        lambda span: span["span_id"] == F.col("last.span_id")
    )
    # Also emit each span's start under its parent's step, so no path has to fit in a single window partition.
    exploded = path_spans.withColumn(
        "step_no", F.explode(F.array(F.col("depth"), F.col("depth") - 1))
    ).filter("step_no >= 0")
    is_own_step = F.col("step_no") == F.col("depth")
    steps = exploded.groupBy("trace_id", "step_no").agg(
        F.max(
            F.when(
                is_own_step, F.struct("span_id", "span_name", "start_us", "duration_us")
            )
        ).alias("own"),
        F.max(F.when(~is_own_step, F.col("start_us"))).alias("next_start_us"),
    )
    contribution_us = F.coalesce(
        F.col("next_start_us") - F.col("own.start_us"), "own.duration_us"
    )
    return steps.select(
        "trace_id",
        "step_no",
        "own.span_id",
        "own.span_name",
        contribution_us.alias("share_us"),
    )


def call_paths(deliveries: DataFrame) -> DataFrame:
    """Aggregate all traces into one call tree, with a row per path of ``service:operation`` labels from a root."""
    label = F.concat(service(), F.lit(":"), "span_name").alias("label")
    forest = Forest.of(deliveries, label, failed(), "duration_us", quadratic=True)
    aggs = alias_columns(
        span_count=F.count("*"),
        trace_count=F.count_distinct("trace_id"),
        error_spans=F.count_if("failed"),
        total_us=F.sum(F.greatest("duration_us", F.lit(0))),
    )
    rooted_spans = (
        forest.with_path("path", lambda span: span["label"])
        .rows()
        .filter(F.col("path").isNotNull())
    )
    return rooted_spans.groupBy(
        *alias_columns(call_path=F.col("path.labels"), depth=F.col("path.depth"))
    ).agg(*aggs)


def _compute_child_coverage(
    children: DataFrame, parents: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute ``child_count`` and ``covered_us`` for each parent with at least one child in ``children``."""
    children_with_parent = with_parent(
        children, parents, ["start_us", "end_us"], hot_keys
    )
    intervals = children_with_parent.groupBy(*PARENT_KEY, "start_us").agg(
        F.count("*").alias("children"),
        F.max(F.greatest("start_us", "parent.start_us")).alias("from_us"),
        F.max(F.least("end_us", "parent.end_us")).alias("to_us"),
    )
    start_order = ChunkedOrder(
        PARENT_KEY,
        ["start_us"],
        floor_to("start_us", CHILD_BUCKET_US) if hot_keys else None,
    )
    added_coverage_us = F.greatest(
        F.col("to_us") - F.greatest("from_us", "reached_us"), F.lit(0)
    )
    return (
        start_order.max_before(intervals, F.col("to_us"), "reached_us")
        .groupBy("trace_id", F.col("parent_span_id").alias("span_id"))
        .agg(
            *alias_columns(
                child_count=F.sum("children"), covered_us=F.sum(added_coverage_us)
            )
        )
    )
