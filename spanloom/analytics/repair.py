"""Split traces that contain unrelated messages because of a leaked trace context."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.context import stable_id
from spanloom.functions.times import to_micros
from spanloom.operators.deliveries import (
    find_hot_parent_keys,
    wait_us,
    deduplicate_full_spans,
    with_parent,
)
from spanloom.operators.forest import Forest
from spanloom.plans.joins import split_by_candidate_keys
from spanloom.plans.scratch import materialize

# A producer span that starts more than this long after its parent ends is treated as a context leak.
LEAK_GAP = timedelta(seconds=10)


def split_leaked_contexts(
    deliveries: DataFrame, max_gap: timedelta = LEAK_GAP
) -> DataFrame:
    """Deduplicate spans and move each late producer span and its descendants to a new trace rooted at that span.

    ``old_trace_id`` and the new ``root_span_id`` are set for reassigned spans and null otherwise. New trace IDs are
    derived deterministically from the producer span's IDs and never collide with an input trace ID.
    Only traces that may contain a late producer span are traversed, and only their spans are shuffled as full rows.
    """
    spans = deduplicate_full_spans(deliveries)
    join_keys = list(schemas.SPAN_KEY)
    producers = spans.filter(
        (F.col("kind") == "PRODUCER") & (F.col("parent_span_id") != F.col("span_id"))
    )
    producers_with_parent = with_parent(
        producers, spans, ["start_us", "duration_us"], find_hot_parent_keys(deliveries)
    )
    split_points = materialize(
        producers_with_parent.filter(wait_us() > to_micros(max_gap)).select(
            *join_keys, F.lit(True).alias("is_cut")
        )
    )
    candidate_spans, unaffected_spans = split_by_candidate_keys(
        spans,
        ["trace_id"],
        split_points.select(F.xxhash64("trace_id").alias("key_hash")),
    )

    is_split_point = F.col("is_cut").isNotNull()
    link_columns = alias_columns(
        is_cut=is_split_point,
        parent_span_id=F.when(~is_split_point, F.col("parent_span_id")),
    )
    split_spans = materialize(
        candidate_spans.join(split_points, join_keys, "left").select(
            *schemas.DELIVERY_KEY, *link_columns
        )
    )
    spans_with_root = (
        Forest.of(split_spans, "is_cut").with_root("span_id", "is_cut").rows()
    )
    reassignments = spans_with_root.filter("root.is_cut").select(
        *schemas.SPAN_KEY, F.col("root.span_id").alias("root_span_id")
    )
    is_reassigned = F.col("root_span_id").isNotNull()
    new_trace_id = stable_id(
        "trace_id", "root_span_id", F.lit(_find_unused_seed(spans, split_points))
    )
    repaired_columns = {
        "trace_id": F.when(is_reassigned, new_trace_id).otherwise(F.col("trace_id")),
        "parent_span_id": F.when(
            ~F.col("span_id").eqNullSafe(F.col("root_span_id")), F.col("parent_span_id")
        ),
        "old_trace_id": F.when(is_reassigned, F.col("trace_id")),
    }
    all_spans = candidate_spans.join(reassignments, join_keys, "left").unionByName(
        unaffected_spans, allowMissingColumns=True
    )
    return all_spans.withColumns(repaired_columns).select(
        *deliveries.columns, "old_trace_id", "root_span_id"
    )


def _find_unused_seed(spans: DataFrame, split_points: DataFrame) -> int:
    """Return the first seed with no trace ID collisions: 0 unless the input includes its own repaired output."""
    existing_ids = spans.select("trace_id").distinct()

    def is_collision_free(seed: int) -> bool:
        candidate_ids = split_points.select(
            stable_id(*schemas.SPAN_KEY, F.lit(seed)).alias("trace_id")
        )
        return candidate_ids.join(existing_ids, "trace_id").isEmpty()

    return next(filter(is_collision_free, count()))
