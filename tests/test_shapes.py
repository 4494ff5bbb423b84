"""Tests for grouping traces by shape, checked against a brute-force tree comparison."""

import random
from collections import defaultdict

from spanloom.analytics.shapes import group_traces_by_shape
from spanloom.operators import forest
from spanloom.sources.dataset import read_table
from tests.samples import span, make_span_df


def brute_force_shape_groups(deliveries_df) -> list[tuple]:
    traces = defaultdict(dict)
    for row in deliveries_df.orderBy("receipt_id").collect():
        traces[row.trace_id].setdefault(row.span_id, row)
    groups = defaultdict(list)
    for trace_id, spans in traces.items():
        children, depths = defaultdict(list), []
        for row in spans.values():
            children[
                row.parent_span_id if row.parent_span_id in spans else None
            ].append(row)

        def serialize_subtree(parent_id, depth):
            depths.extend([depth] * len(children[parent_id]))
            child_shapes = (
                f"{c.service_name!r}{c.span_name!r}{serialize_subtree(c.span_id, depth + 1)}"
                for c in children[parent_id]
            )
            return f"({','.join(sorted(child_shapes))})"

        canonical_shape = serialize_subtree(None, 0)
        if len(depths) == len(spans):
            groups[canonical_shape, len(spans), max(depths)].append(trace_id)
    return sorted(
        (min(trace_ids), len(trace_ids), size, depth)
        for (_, size, depth), trace_ids in groups.items()
    )


def make_similar_traces(spark):
    """Build equal-size random trees and two long chains with mostly identical labels, each twice with different IDs."""
    rng, rows = random.Random(4), []
    trees = [[None, *(rng.randrange(node) for node in range(1, 7))] for _ in range(40)]
    trees += [[None, *range(11)]] * 2
    for tree_index, parents in enumerate(trees):
        null_service_node = rng.randrange(3 * len(parents))
        for copy_index in range(2):
            span_ids = rng.sample(range(1, 100), len(parents))
            for node, parent in enumerate(parents):
                parent_id = (
                    rng.choice([None, 999]) if parent is None else span_ids[parent]
                )
                service = None if node == null_service_node else "null"
                rows.append(
                    span(
                        1 + 2 * tree_index + copy_index,
                        span_ids[node],
                        parent_id,
                        service_name=service,
                    )
                )
    return make_span_df(spark, rows + rng.choices(rows, k=30))


def test_shape_groups_match_brute_force(spark, dataset):
    deliveries_df = read_table(spark, dataset, "spans")
    assert sorted(
        group_traces_by_shape(deliveries_df).collect()
    ) == brute_force_shape_groups(deliveries_df)


def test_duplicate_deliveries_do_not_split_shape_group_at_size_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "QUADRATIC_PACK_LIMIT", 12)
    deliveries_df = make_similar_traces(spark)
    assert sorted(
        group_traces_by_shape(deliveries_df).collect()
    ) == brute_force_shape_groups(deliveries_df)


def test_distinguishes_large_traces_with_similar_shapes(spark, monkeypatch):
    monkeypatch.setattr(forest, "QUADRATIC_PACK_LIMIT", 2)
    deliveries_df = make_similar_traces(spark)
    assert sorted(
        group_traces_by_shape(deliveries_df).collect()
    ) == brute_force_shape_groups(deliveries_df)
