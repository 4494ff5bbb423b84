"""Group traces by the shape of their operation tree.

A shape is identified by a 256-bit hash that ignores IDs, timestamps and sibling order. Small and large
traces are hashed differently, which is safe because traces with the same shape have the same span count.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.operators.forest import Forest
from spanloom.plans.joins import lookup_join, salted_join
from spanloom.plans.scratch import materialize

_NODE_KEY = ["trace_id", "node"]
_ROOT_PARENT = ""


def group_traces_by_shape(deliveries: DataFrame) -> DataFrame:
    """Return one row per shape, with the lowest trace ID as an example. Traces with a parent cycle are excluded."""
    label = F.to_json(F.array("service_name", "span_name")).alias("label")
    forest = Forest.of(
        deliveries, label, quadratic=True, by_span_count=True
    ).with_depth()
    shapes = _hash_small_trace_shapes(forest.packed)
    if forest.spread is not None:
        shapes = shapes.unionByName(_hash_large_trace_shapes(forest.spread))
    groups = shapes.groupBy("shape", "span_count", "max_depth").agg(
        *alias_columns(
            example_trace_id=F.min("trace_id"),
            trace_count=F.count("*"),
            is_tree=F.bool_and("is_tree"),
        )
    )
    return groups.filter("is_tree").select(
        "example_trace_id", "trace_count", "span_count", "max_depth"
    )


def _hash_small_trace_shapes(traces: DataFrame) -> DataFrame:
    """Hash each trace bottom-up as a Merkle tree: a span's hash combines its label and its children's hashes."""
    spans = F.col("spans")
    is_tree = F.forall(spans, lambda span: span["depth"].isNotNull())
    max_depth = F.array_max(spans["depth"])

    def hash_level(child_hashes: Column, depth: Column) -> Column:
        def hash_span(span: Column) -> Column:
            children = F.filter(
                child_hashes, lambda child: child["parent"] == span["span_id"]
            )
            digest = _digest(span["label"], F.sort_array(children["digest"]))
            return F.struct(
                *alias_columns(parent=span["parent_span_id"], digest=digest)
            )

        return F.transform(
            F.filter(spans, lambda span: span["depth"] == depth), hash_span
        )

    initial_hashes = F.array().cast("array<struct<parent:string,digest:string>>")
    root_hashes = F.aggregate(
        F.sequence(max_depth, F.lit(0)), initial_hashes, hash_level
    )
    shape = F.when(is_tree, _digest(F.sort_array(root_hashes["digest"])))
    span_count = F.array_size(spans).cast("bigint")
    return traces.select(
        "trace_id",
        *alias_columns(
            shape=shape, span_count=span_count, max_depth=max_depth, is_tree=is_tree
        ),
    )


def _hash_large_trace_shapes(spans: DataFrame) -> DataFrame:
    """Fingerprint large traces by their (depth, label) pairs, hashing the full tree only on a collision."""
    aggregations = alias_columns(
        outline=_digest(*_multiset_hash_aggs(_digest("depth", "label"))),
        span_count=F.count("*"),
        max_depth=F.max("depth"),
        is_tree=F.count("depth") == F.count("*"),
    )
    traces = materialize(spans.groupBy("trace_id").agg(*aggregations).filter("is_tree"))
    duplicate_fingerprints = (
        traces.groupBy("outline").count().filter(F.col("count") > 1)
    )
    if duplicate_fingerprints.isEmpty():
        return traces.withColumnRenamed("outline", "shape")
    ambiguous_trace_ids = materialize(
        salted_join(
            traces, duplicate_fingerprints, ["outline"], "left_semi", ["trace_id"]
        ).select("trace_id")
    )
    tree_hashes = _contract_trees(
        lookup_join(spans, ambiguous_trace_ids, ["trace_id"], "left_semi", ["span_id"]),
        ambiguous_trace_ids,
    )
    traces_with_hash = traces.join(tree_hashes, "trace_id", "left")
    return traces_with_hash.withColumn("shape", F.coalesce("label", "outline")).drop(
        "label", "outline"
    )


def _contract_trees(spans: DataFrame, trace_ids: DataFrame) -> DataFrame:
    """Contract each trace to a single node whose ``label`` is a hash of the whole tree (Miller and Reif, 1985).

    Alternates between merging leaves into their parents (rake) and shortening chains (compress), for a logarithmic
    number of iterations. Each step depends only on the tree structure, so isomorphic trees contract identically.
    """
    parent_id = F.when(F.col("depth") == 0, _ROOT_PARENT).otherwise(
        F.col("parent_span_id")
    )
    virtual_roots = trace_ids.withColumns(
        {"node": F.lit(_ROOT_PARENT), "depth": F.lit(-1), "label": F.lit("top")}
    )
    nodes = spans.select(
        "trace_id",
        *alias_columns(node=F.col("span_id"), up=parent_id, label=_digest("label")),
        "depth",
    )
    nodes = materialize(nodes.unionByName(virtual_roots, allowMissingColumns=True))
    for iteration in count():
        nodes = materialize(_merge_leaves(nodes))
        if nodes.filter(F.col("up").isNotNull()).isEmpty():
            return nodes.select("trace_id", "label")
        nodes = materialize(_compress_chains(nodes, iteration))


def _merge_leaves(nodes: DataFrame) -> DataFrame:
    parents = nodes.select(
        "trace_id", F.coalesce("up", "node").alias("node")
    ).distinct()
    leaves = nodes.join(parents, _NODE_KEY, "left_anti")
    leaf_hashes = leaves.groupBy("trace_id", F.col("up").alias("node")).agg(
        _digest(*_multiset_hash_aggs("label")).alias("leaves")
    )
    internal_nodes = nodes.join(parents, _NODE_KEY, "left_semi").join(
        leaf_hashes, _NODE_KEY, "left"
    )
    label = F.when(F.col("leaves").isNull(), F.col("label")).otherwise(
        _digest(F.lit("fold"), "label", "leaves")
    )
    return internal_nodes.withColumn("label", label).drop("leaves")


def _compress_chains(nodes: DataFrame, iteration: int) -> DataFrame:
    """Merge single-child parents into their child. A deterministic coin flip per depth selects disjoint pairs."""

    def is_selected_depth(depth: Column) -> Column:
        return F.xxhash64(depth, F.lit(iteration)) < 0

    child_stats = nodes.groupBy("trace_id", F.col("up").alias("node")).agg(
        *alias_columns(
            children=F.count("*"), child=F.max("node"), child_depth=F.max("depth")
        )
    )
    nodes_with_child = nodes.join(
        child_stats.filter(
            (F.col("children") == 1) & ~is_selected_depth(F.col("child_depth"))
        ),
        _NODE_KEY,
        "left",
    )
    should_merge = (
        F.col("child").isNotNull()
        & F.col("up").isNotNull()
        & is_selected_depth(F.col("depth"))
    )
    child_updates = nodes_with_child.filter(should_merge).select(
        "trace_id",
        *alias_columns(
            node=F.col("child"), parent_up=F.col("up"), parent_label=F.col("label")
        ),
    )
    remaining_nodes = nodes_with_child.filter(~should_merge).join(
        child_updates, _NODE_KEY, "left"
    )
    merged_label = _digest(F.lit("chain"), "parent_label", "label")
    label = F.when(F.col("parent_label").isNull(), F.col("label")).otherwise(
        merged_label
    )
    return remaining_nodes.select(
        *_NODE_KEY,
        *alias_columns(up=F.coalesce("parent_up", "up"), label=label),
        "depth",
    )


def _digest(*columns: ColumnOrName) -> Column:
    return F.sha2(F.concat_ws(",", *columns), 256)


def _multiset_hash_aggs(digest: ColumnOrName) -> list[Column]:
    """Return order-independent aggregates that identify a multiset of hashes without collecting them."""
    words = [
        F.conv(F.substring(digest, start, 16), 16, 10).cast("decimal(28,0)")
        for start in (1, 17, 33, 49)
    ]
    return [F.count("*"), *map(F.sum, words)]
