"""Filter spans and mask their attributes before traces are forwarded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.operators.deliveries import (
    find_hot_parent_keys,
    deduplicate_full_spans,
    with_parent,
)
from spanloom.operators.forest import Forest
from spanloom.plans.scratch import materialize


@dataclass(frozen=True)
class SpanRules:
    """Filtering and masking rules. ``keep`` is a SQL predicate on span columns; attribute keys must match exactly."""

    keep: str = "true"
    delete_attributes: Sequence[str] = ()
    hash_attributes: Sequence[str] = ()

    def masked_attributes(self) -> Column:
        """Apply the delete and hash rules to ``attributes``, preserving order, duplicate keys and nulls."""

        def has_key(entry: Column, keys: Sequence[str]) -> Column:
            return entry["key"].isin(*keys).eqNullSafe(True)

        def mask_entry(entry: Column) -> Column:
            hashed_entry = entry.withField("value", F.sha2(entry["value"], 256))
            return F.when(has_key(entry, self.hash_attributes), hashed_entry).otherwise(
                entry
            )

        return F.transform(
            F.filter(
                "attributes", lambda entry: ~has_key(entry, self.delete_attributes)
            ),
            mask_entry,
        )


def transform_spans(deliveries: DataFrame, rules: SpanRules = SpanRules()) -> DataFrame:
    """Deduplicate, filter and mask spans, reparenting each to its nearest ancestor that was not dropped.

    Deduplication keeps the first delivery. The new parent is the ``parent_span_id`` of the topmost dropped span, or
    null if the dropped ancestors form a cycle. The hash join builds on the dropped span ids and streams the retained
    spans, so no task has to buffer or sort their content.
    """
    spans = deduplicate_full_spans(deliveries)
    is_retained = F.expr(rules.keep).eqNullSafe(True)
    dropped_edges = materialize(
        spans.filter(~is_retained).select(*schemas.DELIVERY_KEY, "parent_span_id")
    )
    dropped = Forest.of(dropped_edges).with_root("parent_span_id").rows()
    retained = spans.filter(rules.keep).withColumn(
        "attributes", rules.masked_attributes()
    )
    joined = with_parent(
        retained,
        dropped.hint("shuffle_hash"),
        ["root"],
        find_hot_parent_keys(deliveries),
        "left",
    )
    parent_id = F.when(F.col("parent").isNull(), F.col("parent_span_id")).otherwise(
        F.col("parent.root.parent_span_id")
    )
    return joined.withColumn("parent_span_id", parent_id).select(*deliveries.columns)
