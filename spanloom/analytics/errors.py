"""Error propagation reports: where errors originate and which sends have downstream failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import failed, service
from spanloom.operators.deliveries import (
    PARENT_KEY,
    find_hot_parent_keys,
    deduplicate_spans,
    with_parent,
)
from spanloom.operators.forest import Forest
from spanloom.plans.joins import lookup_join
from spanloom.plans.scratch import materialize


def error_origins_by_operation(deliveries: DataFrame) -> DataFrame:
    """Count failures and error origins (failed spans with no failed child) for each failing operation."""
    details = F.when(
        failed(), F.struct("parent_span_id", service(), "span_name", "status_message")
    ).alias("failure")
    failures = (
        deduplicate_spans(deliveries, details)
        .dropna(subset="failure")
        .select(*schemas.SPAN_KEY, "failure.*")
    )
    failures = materialize(
        failures.withColumn("parent_span_id", F.nullif("parent_span_id", "span_id"))
    )

    parents_of_failures = (
        failures.select(*PARENT_KEY)
        .distinct()
        .toDF(*schemas.SPAN_KEY)
        .withColumn("has_failed_child", F.lit(True))
    )
    failures_with_parent = with_parent(
        failures, failures, ["span_id"], find_hot_parent_keys(failures), "left"
    )
    classified = failures_with_parent.join(
        parents_of_failures, list(schemas.SPAN_KEY), "left"
    )
    is_origin = F.col("has_failed_child").isNull()
    operation_keys = ["service_name", "span_name"]
    aggs = alias_columns(
        failed_spans=F.count("*"),
        origins=F.count_if(is_origin),
        passed_up=F.count_if(is_origin & F.col("parent").isNotNull()),
        origin_traces=F.count_distinct(F.when(is_origin, F.col("trace_id"))),
    )
    origins = failures.dropna(subset="status_message").join(
        parents_of_failures, list(schemas.SPAN_KEY), "left_anti"
    )
    most_common_message = F.min_by(
        "status_message", F.struct(-F.col("count"), "status_message")
    ).alias("top_message")
    top_messages = (
        origins.groupBy(*operation_keys, "status_message")
        .count()
        .groupBy(*operation_keys)
        .agg(most_common_message)
    )
    return (
        classified.groupBy(*operation_keys)
        .agg(*aggs)
        .join(top_messages, operation_keys, "left")
    )


def sends_with_downstream_errors(deliveries: DataFrame) -> DataFrame:
    """Return successful PRODUCER spans that have failed descendants, with the failure count and nearest failure."""
    error_trace_ids = materialize(
        deliveries.filter(failed()).select("trace_id").distinct()
    )
    candidates = lookup_join(
        deliveries, error_trace_ids, ["trace_id"], "left_semi", ["receipt_id"]
    )
    is_send = (F.col("kind") == "PRODUCER").alias("is_send")
    forest = Forest.of(candidates, "span_name", is_send, failed(), quadratic=True)
    ancestors = forest.above_marks(lambda span: span["failed"])
    failure_cols = alias_columns(
        failed_descendants=F.col("marks"),
        nearest_hops=F.col("nearest.hops"),
        nearest_span_id=F.col("nearest.span_id"),
    )
    return ancestors.filter(F.col("is_send") & ~F.col("failed")).select(
        *schemas.SPAN_KEY, "span_name", *failure_cols
    )
