"""Trace integrity checks: detect oversized, malformed and fragmented traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import (
    DESTINATION,
    OFFSET,
    PARTITION,
    attribute,
    attribute_bytes,
)
from spanloom.operators.deliveries import (
    PARENT_KEY,
    find_hot_parent_keys,
    deduplicate_spans,
    with_parent,
)
from spanloom.plans.components import connected_components
from spanloom.plans.joins import salted_join
from spanloom.plans.scratch import materialize


def top_traces_by_span_count(deliveries: DataFrame, count: int = 100) -> DataFrame:
    """Return the largest traces by span count, each with its highest fan-out parent span."""
    spans = deduplicate_spans(
        deliveries, "parent_span_id", attribute_bytes().alias("bytes")
    )
    totals_by_parent = spans.groupBy(*PARENT_KEY).agg(
        *alias_columns(spans=F.count("*"), bytes=F.sum("bytes"))
    )
    fan_out_sort_key = F.struct(
        -F.col("spans"),
        *alias_columns(busiest_parent=F.col("parent_span_id"), fan_out=F.col("spans")),
    )
    top_parent = F.min(F.when(F.col("parent_span_id").isNotNull(), fan_out_sort_key))
    aggs = alias_columns(
        span_count=F.sum("spans"), attribute_bytes=F.sum("bytes"), busiest=top_parent
    )
    traces = materialize(totals_by_parent.groupBy("trace_id").agg(*aggs))
    sort_cols = [F.desc("span_count"), "trace_id"]
    top_traces = traces.orderBy(*sort_cols).limit(count)
    return top_traces.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("size_rank"),
        "trace_id",
        "span_count",
        (F.col("span_count") / traces.agg(F.sum("span_count")).scalar()).alias("share"),
        "attribute_bytes",
        "busiest.busiest_parent",
        F.zeroifnull("busiest.fan_out").alias("fan_out"),
    )


def find_malformed_traces(deliveries: DataFrame) -> DataFrame:
    """Return traces that do not have exactly one root span or have any other defect, with counts by defect type."""
    outcome = F.struct("duration_us", "status_code")
    spans = deduplicate_spans(
        deliveries,
        "parent_span_id",
        "start_us",
        "duration_us",
        conflicting=F.min(outcome) != F.max(outcome),
    )
    spans_with_parent = with_parent(
        spans, spans, ["start_us"], find_hot_parent_keys(deliveries), "left"
    )
    is_root = F.col("parent_span_id").isNull()
    defects = {
        "orphans": ~is_root & F.col("parent").isNull(),
        "self_parents": F.col("parent_span_id") == F.col("span_id"),
        "early_children": F.col("start_us") < F.col("parent.start_us"),
        "negative_durations": F.col("duration_us") < 0,
        "conflicting_spans": F.col("conflicting"),
    }
    traces = spans_with_parent.groupBy("trace_id").agg(
        *alias_columns(span_count=F.count("*"), first_spans=F.count_if(is_root)),
        *(F.count_if(condition).alias(name) for name, condition in defects.items()),
    )
    return traces.filter((F.col("first_spans") != 1) | (F.greatest(*defects) > 0))


def group_linked_traces(deliveries: DataFrame) -> DataFrame:
    """Group traces linked by shared messages, directly or transitively, into connected components of two or more.

    Each trace is linked only to the minimum trace ID that references the same message. This gives the same
    components as linking all pairs, with just one edge per reference.
    """
    message_id = F.array(*map(attribute, (DESTINATION, PARTITION, OFFSET)))
    spans = materialize(
        deduplicate_spans(deliveries, message_id.alias("place")).drop("span_id")
    )
    join_keys = ["topic", "partition", "offset"]
    message_refs = spans.select(
        "trace_id", *(F.col("place")[i].alias(name) for i, name in enumerate(join_keys))
    ).dropna()
    trace_id_bounds = message_refs.groupBy(*join_keys).agg(
        *alias_columns(lowest=F.min("trace_id"), highest=F.max("trace_id"))
    )
    edges = salted_join(
        message_refs,
        trace_id_bounds.filter("lowest != highest"),
        join_keys,
        "inner",
        ["trace_id"],
    )
    components = connected_components(
        edges.select(*alias_columns(a=F.col("trace_id"), b=F.col("lowest")))
    )

    span_counts = spans.groupBy("trace_id").count()
    members = materialize(
        components.select("node", "component")
        .toDF("trace_id", "journey_id")
        .join(span_counts, "trace_id")
    )
    component_stats = members.groupBy("journey_id").agg(
        *alias_columns(journey_traces=F.count("*"), journey_spans=F.sum("count"))
    )
    members_with_stats = salted_join(
        members, component_stats, ["journey_id"], "inner", ["trace_id"]
    )
    return members_with_stats.select("trace_id", *component_stats.columns)
