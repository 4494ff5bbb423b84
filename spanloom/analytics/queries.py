"""Span reports and streaming metrics that run against a dataset.

Each job processes all available input in a fresh scratch directory and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanloom import schemas
from spanloom.analytics import (
    clocks,
    dependencies,
    errors,
    integrity,
    latency,
    live,
    profiles,
    repair,
    shapes,
)
from spanloom.analytics.distinct_traces import TraceSketches
from spanloom.plans.scratch import scratch_path
from spanloom.sources.dataset import read_table, stream_table
from spanloom.sources.table import Table
from spanloom.streaming.runner import Run


def span_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per operation, per service and overall."""
    return latency.latency_percentiles(read_table(spark, data_dir, "spans"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per operation in bounded memory."""
    return latency.approximate_daily_quantiles(read_table(spark, data_dir, "spans"))


def span_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spans per service and hour in base-2 exponential latency buckets, for heat maps."""
    return latency.latency_histogram(read_table(spark, data_dir, "spans"))


def slowest_span_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slowest spans per operation and hour."""
    return latency.slowest_spans(read_table(spark, data_dir, "spans"))


def span_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report span arrival delays and delivery counts per service."""
    return latency.arrival_delays(read_table(spark, data_dir, "spans"))


def release_latency_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each operation's latency and error rate against the previous service version."""
    return latency.compare_releases(read_table(spark, data_dir, "spans"))


def peak_span_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent spans per service and hour."""
    return latency.peak_concurrency(read_table(spark, data_dir, "spans"))


def service_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service graph of calls and messages, with traffic, failures and latency per edge."""
    return dependencies.service_edges(read_table(spark, data_dir, "spans"))


def topic_flow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic-to-topic flow graph, with the service, traffic and latency of each hop."""
    return dependencies.topic_edges(read_table(spark, data_dir, "spans"))


def service_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all services downstream of each service, per day."""
    return dependencies.downstream_services(read_table(spark, data_dir, "spans"))


def queue_wait_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queue wait times per topic and consumer group."""
    return dependencies.queue_wait_times(read_table(spark, data_dir, "spans"))


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily message latency from the initial send to the output topic."""
    return dependencies.end_to_end_latencies(read_table(spark, data_dir, "spans"))


def clock_skew_by_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report evidence of clock skew between pairs of instances."""
    return clocks.skew_by_instance(read_table(spark, data_dir, "spans"))


def adjust_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time offsets that keep child spans from starting before their parents in a trace view."""
    return clocks.skew_adjustments(read_table(spark, data_dir, "spans"))


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each span's duration excluding time spent in its children."""
    return profiles.self_times(read_table(spark, data_dir, "spans"))


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trace's critical path: the chain of spans that determines its end time."""
    return profiles.critical_paths(read_table(spark, data_dir, "spans"))


def call_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all traces into a single call tree, suitable for a flame graph."""
    return profiles.call_paths(read_table(spark, data_dir, "spans"))


def trace_shape_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traces per distinct operation tree."""
    return shapes.group_traces_by_shape(read_table(spark, data_dir, "spans"))


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify operations that originate errors rather than only propagating them."""
    return errors.error_origins_by_operation(read_table(spark, data_dir, "spans"))


def search_descendant_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful sends that led to a downstream failure."""
    return errors.sends_with_downstream_errors(read_table(spark, data_dir, "spans"))


def largest_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest traces, to help detect context leaks and retry loops."""
    return integrity.top_traces_by_span_count(read_table(spark, data_dir, "spans"))


def trace_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed traces and the integrity checks they fail."""
    return integrity.find_malformed_traces(read_table(spark, data_dir, "spans"))


def stitch_broken_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related traces that were split by a context propagation failure."""
    return integrity.group_linked_traces(read_table(spark, data_dir, "spans"))


def split_leaked_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each send with a leaked context into its own trace, write all spans, and return those reassigned."""
    schema = f"{schemas.SPAN_SCHEMA}, old_trace_id string, root_span_id string"
    repaired_table = Table(spark, scratch_path(spark, "repaired-spans"), schema)
    repaired_table.append(
        repair.split_leaked_contexts(read_table(spark, data_dir, "spans"))
    )
    reassigned_spans = repaired_table.read().filter("root_span_id IS NOT NULL")
    return reassigned_spans.selectExpr(
        "old_trace_id AS trace_id",
        "span_id",
        "parent_span_id",
        "root_span_id",
        "trace_id AS new_trace_id",
    )


def approx_distinct_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and trailing-day distinct trace counts per service from stored hourly sketches."""
    sketches = TraceSketches(spark, scratch_path(spark, "trace-sketches"))
    sketches.add(read_table(spark, data_dir, "spans"))
    return sketches.hourly()


def stream_span_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the span stream into rate, error and duration metrics per operation and five-minute window."""
    scratch_dir = scratch_path(spark, "span-metrics")
    metrics = live.SpanMetrics(spark, f"{scratch_dir}/table")
    metrics.follow(
        stream_table(spark, data_dir, "spans"), Run(f"{scratch_dir}/checkpoint")
    ).awaitTermination()
    return metrics.read()


def stream_unconsumed_publishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the span stream and return the publishes that were not consumed within five minutes."""
    scratch_dir = scratch_path(spark, "unconsumed-publishes")
    publishes = live.UnconsumedPublishes(spark, scratch_dir)
    publishes.follow(
        stream_table(spark, data_dir, "spans"), Run(f"{scratch_dir}/checkpoint")
    ).awaitTermination()
    return publishes.unanswered()


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the span stream and return the periods in which a service had a high error rate."""
    scratch_dir = scratch_path(spark, "error-alerts")
    monitor = live.ErrorAlerts(spark, scratch_dir)
    monitor.follow(
        stream_table(spark, data_dir, "spans"), Run(f"{scratch_dir}/checkpoint")
    ).awaitTermination()
    return monitor.alerts.read()
