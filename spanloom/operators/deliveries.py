"""Span deduplication and parent joins.

The span table holds one row per delivery, and a span can be redelivered, possibly with different content.
Throughout this library, the delivery with the lowest ``receipt_id`` is the canonical record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.functions.spans import end_us, failed
from spanloom.plans.joins import HotKeys, salted_join, split_by_candidate_keys
from spanloom.plans.scratch import materialize

PARENT_KEY = ("trace_id", "parent_span_id")


def deduplicate_spans(
    deliveries: DataFrame,
    *columns: ColumnOrName,
    within: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return each span's first delivery, with its ids and the given columns (all columns by default).

    Expressions are evaluated before the shuffle, so only their results are shuffled. ``aggregates`` are
    computed over all of a span's deliveries. ``within`` adds columns to the deduplication key.
    """
    keys = [*within, *schemas.SPAN_KEY]
    record = F.struct(
        *(columns or [name for name in deliveries.columns if name not in keys])
    )
    # Apply the null filter a later join would infer, so both sides of a self-join share one scan and one shuffle.
    with_ids = deliveries.filter(
        F.col("trace_id").isNotNull() & F.col("span_id").isNotNull()
    )
    # Group by span id first: sorts compare a prefix of the first key, and all rows of a large trace would tie.
    grouped = with_ids.withColumn("first", record).groupBy(*reversed(keys))
    spans = grouped.agg(
        F.min_by("first", "receipt_id").alias("first"), *alias_columns(**aggregates)
    )
    return spans.select(*keys, "first.*", *aggregates)


def deduplicate_full_spans(
    deliveries: DataFrame, within: Sequence[str] = (), repeated: DataFrame | None = None
) -> DataFrame:
    """Deduplicate like ``deduplicate_spans`` with all columns, without shuffling or sorting spans delivered once.

    Key hashes identify candidate duplicates. The input is scanned three times, so it should be materialized.
    To save one scan, pass the ``count_deliveries`` rows with a non-null hash as ``repeated``.
    """
    keys = [*within, *schemas.SPAN_KEY]
    with_ids = deliveries.dropna(subset=list(schemas.SPAN_KEY))
    if repeated is None:
        repeated = (
            with_ids.groupBy(F.xxhash64(*keys).alias("key_hash"))
            .count()
            .filter(F.col("count") > 1)
        )
    candidate_duplicates, unique_spans = split_by_candidate_keys(
        with_ids, keys, repeated
    )
    return unique_spans.unionByName(
        materialize(deduplicate_spans(candidate_duplicates, within=within))
    )


def count_deliveries(deliveries: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return partial counts that sum to the number of deliveries in each ``within`` group.

    Each candidate duplicate in a group gets its own ``key_hash`` and ``count``. The rest share a row with a null hash.
    """
    per_span = deliveries.groupBy(
        *within, F.xxhash64(*within, *schemas.SPAN_KEY).alias("key_hash")
    ).count()
    duplicate_hash = F.when(F.col("count") > 1, F.col("key_hash")).alias("key_hash")
    return per_span.groupBy(*within, duplicate_hash).agg(F.sum("count").alias("count"))


def save_bucketed_by_span(
    deliveries: DataFrame, table: str, path: str, buckets: int
) -> DataFrame:
    """Save deliveries as a new bucketed table on which ``deduplicate_spans`` needs no shuffle."""
    keys = list(reversed(schemas.SPAN_KEY))
    deliveries.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(
        *keys
    ).saveAsTable(table, path=path)
    return deliveries.sparkSession.table(table)


def find_hot_parent_keys(deliveries: DataFrame) -> HotKeys:
    """Find skewed parent keys, which have too many children for a single task."""
    return HotKeys.find(deliveries, PARENT_KEY)


def with_parent(
    children: DataFrame,
    parents: DataFrame,
    fields: Sequence[ColumnOrName],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join each span to its parent in the same trace, adding the parent's ``fields`` as the struct ``parent``."""
    parent_lookup = parents.select(
        "trace_id",
        F.col("span_id").alias("parent_span_id"),
        F.struct(*fields).alias("parent"),
    )
    return salted_join(
        children, parent_lookup, PARENT_KEY, how, spread_by=["span_id"], hot=hot_keys
    )


def parent_links(deliveries: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Inner-join spans to their parents, returning the given columns for both the span and its ``parent``."""
    spans = deduplicate_spans(deliveries, "parent_span_id", *columns)
    fields = [
        name for name in spans.columns if name not in {*schemas.SPAN_KEY, *PARENT_KEY}
    ]
    return with_parent(spans, spans, fields, find_hot_parent_keys(deliveries))


def is_message_consumption() -> Column:
    """Return whether a span consumes a message produced by its ``parent``."""
    return (F.col("kind") == "CONSUMER") & (F.col("parent.kind") == "PRODUCER")


def wait_us() -> Column:
    """Return the time from the end of a span's ``parent`` to its own start. Clock skew can make it negative."""
    return F.col("start_us") - F.col("parent.start_us") - F.col("parent.duration_us")


def summarize_traces(deliveries: DataFrame) -> DataFrame:
    """Compute ``span_count``, ``duration_us``, ``longest_us`` (longest span) and ``error_spans`` per trace."""
    spans = deduplicate_spans(deliveries, "start_us", "duration_us", failed())
    return spans.groupBy("trace_id").agg(
        *trace_extent_aggregates(),
        F.max("duration_us").alias("longest_us"),
        F.count_if("failed").alias("error_spans"),
    )


def trace_extent_aggregates() -> list[Column]:
    """Return the per-trace aggregates ``span_count`` and ``duration_us`` (earliest start to latest end)."""
    return alias_columns(
        span_count=F.count("*"), duration_us=F.max(end_us()) - F.min("start_us")
    )
