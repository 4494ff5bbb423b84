"""Tree traversal over the parent links of traces of any size or depth.

Nearly all traces are small. Each of those is packed into one array and traversed within its row, at the cost of a
single shuffle. Traces above a size limit stay distributed and are traversed with joins. Both strategies evaluate
the same caller-supplied expressions, so they give the same results.

A root is a span whose parent is null or not in its trace. A span in or below a parent cycle has no root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.operators.deliveries import (
    find_hot_parent_keys,
    deduplicate_spans,
    with_parent,
)
from spanloom.plans.joins import HotKeys, lookup_join
from spanloom.plans.jumping import (
    PathFoldResult,
    Combine,
    fold_root_paths,
    fold_root_paths_in_array,
)
from spanloom.plans.scratch import materialize
from spanloom.plans.subtrees import count_subtree_marks

# A packed trace takes a few megabytes at most. O(size * depth) operations need the lower limit.
PACK_LIMIT = 20_000
QUADRATIC_PACK_LIMIT = 64

MAX_LISTED_TRACES = 1_000

SpanExpression = Callable[[Column], Column]


@dataclass(frozen=True)
class Forest:
    """The span trees of all traces. Callbacks passed to its methods receive a span as a struct of ``fields``.

    ``packed`` has one row per small trace, with the array ``spans`` and the index of each span's parent in
    ``parents``. ``spread`` has one row per span of the large traces, and is None if there are none.
    """

    fields: Sequence[str]
    packed: DataFrame
    spread: DataFrame | None = None
    busy: HotKeys | None = None
    ascent: PathFoldResult | None = None

    @classmethod
    def of(
        cls,
        deliveries: DataFrame,
        *columns: ColumnOrName,
        quadratic: bool = False,
        by_span_count: bool = False,
        sizes: DataFrame | None = None,
    ) -> Forest:
        """Build a forest of deduplicated spans, with their ids and the given columns.

        Set ``quadratic`` for operations that may visit every ancestor of every span, such as building path strings.
        Traces are sized by delivery count, which is cheap. ``by_span_count`` counts distinct spans instead, for
        callers that need traces with equal span counts to use the same strategy. Pass ``sizes`` (``count`` per
        ``trace_id``) if a smaller table provides them. Sizes only affect the choice of traversal strategy.
        """
        rows = deliveries.select(
            *schemas.SPAN_KEY, "receipt_id", "parent_span_id", *columns
        )
        value_columns = rows.columns[3:]
        if by_span_count:
            rows = materialize(deduplicate_spans(rows))
        small, large = _split_by_size(
            rows, QUADRATIC_PACK_LIMIT if quadratic else PACK_LIMIT, sizes
        )
        forest = cls(["span_id", *value_columns], _pack_traces(small, value_columns))
        if large is None:
            return forest
        return replace(
            forest,
            spread=deduplicate_spans(large, *value_columns),
            busy=find_hot_parent_keys(large),
        )

    def rows(self) -> DataFrame:
        """Flatten the forest to one row per span."""
        # The arrays are never empty, and plain inline would make the optimizer recompute each one to check that.
        unpacked = self.packed.select(*self._trace_columns(), F.inline_outer("spans"))
        return unpacked if self.spread is None else unpacked.unionByName(self.spread)

    def describe(self, span_refs: DataFrame) -> DataFrame:
        """Left-join ``span_refs`` to ``rows`` on the span key. The added columns are null for unmatched spans."""
        if self.spread is not None:
            return span_refs.join(self.rows(), list(schemas.SPAN_KEY), "left")
        # Packed traces are already partitioned by trace id, so joining on that alone avoids reshuffling them.
        joined = span_refs.join(self.packed, "trace_id", "left")
        with_span = joined.withColumn(
            "_span", F.get("spans", _index_of(F.col("span_id")))
        )
        span = F.col("_span")
        trace_columns = [name for name in self._trace_columns() if name != "trace_id"]
        return with_span.select(
            *span_refs.columns,
            *(
                F.when(span.isNotNull(), F.col(name)).alias(name)
                for name in trace_columns
            ),
            *(span[name].alias(name) for name in self.fields if name != "span_id"),
        )

    def fold_down(
        self, name: str, step: Callable[[Column, Column], Column], combine: Combine
    ) -> Forest:
        """Add the field ``name`` by folding along the path from the root to each span; null if there is no root.

        ``step(span, parent)`` returns one span's non-null contribution; ``parent`` is null for a root.
        ``combine(prefix, suffix)`` merges two adjacent path segments and must be associative.
        """
        spans = F.col("spans")
        steps = F.zip_with(
            spans, "parents", lambda span, index: step(span, F.get(spans, index))
        )
        folded = F.zip_with(
            spans,
            fold_root_paths_in_array(F.col("parents"), steps, combine),
            lambda span, result: span.withField(
                name, F.when(result["up"].isNull(), result["value"])
            ),
        )
        forest = replace(
            self,
            fields=[*self.fields, name],
            packed=self.packed.withColumn("spans", folded),
        )
        if self.spread is None:
            return forest

        joined = with_parent(self.spread, self.spread, self.fields, self.busy, "left")
        step_value = step(F.struct(*self.fields), F.col("parent"))
        nodes = joined.withColumns(
            {"up": F.col("parent.span_id"), "value": step_value}
        ).drop("parent")
        fold_result = fold_root_paths(
            nodes.withColumnRenamed("span_id", "node"), ["trace_id"], combine
        )
        folded_nodes = fold_result.rooted.unionByName(
            fold_result.stuck.withColumn("value", F.lit(None))
        ).drop("up")
        return replace(
            forest,
            spread=folded_nodes.withColumnsRenamed({"node": "span_id", "value": name}),
            ascent=fold_result,
        )

    def with_depth(self) -> Forest:
        """Add the field ``depth``: 0 for a root, null for a span without one."""
        return self.fold_down(
            "depth",
            lambda _, parent: parent.isNotNull().cast("int"),
            lambda a, b: a + b,
        )

    def with_root(self, *fields: str) -> Forest:
        """Add the field ``root``: a struct with the given fields of the span's root, which may be the span itself."""

        def step(span: Column, _: Column) -> Column:
            return F.struct(*(span[field].alias(field) for field in fields))

        return self.fold_down("root", step, lambda prefix, _: prefix)

    def with_path(
        self, name: str, label: SpanExpression, separator: str = " > "
    ) -> Forest:
        """Add the field ``name``: a struct with the ``labels`` from the root down to the span, and its ``depth``."""

        def step(span: Column, _: Column) -> Column:
            return F.struct(
                *alias_columns(
                    labels=label(span), depth=F.lit(0), lowest=span["span_id"]
                )
            )

        def combine(prefix: Column, suffix: Column) -> Column:
            # Segments with the same minimum id indicate a cycle; null the labels so they don't keep doubling in size.
            is_acyclic = prefix["lowest"] != suffix["lowest"]
            labels = F.when(
                is_acyclic,
                F.concat(prefix["labels"], F.lit(separator), suffix["labels"]),
            )
            depth = prefix["depth"] + suffix["depth"] + 1
            min_span_id = F.least(prefix["lowest"], suffix["lowest"])
            return F.struct(
                *alias_columns(labels=labels, depth=depth, lowest=min_span_id)
            )

        return self.fold_down(name, step, combine)

    def with_trace_min(self, name: str, value: SpanExpression) -> Forest:
        """Add the column ``name``: the minimum non-null value over the trace's spans."""
        array_expr = F.array_min(F.transform("spans", value))
        return self._with_trace_column(
            name, array_expr, F.min(value(F.struct(*self.fields)))
        )

    def with_span_count(self) -> Forest:
        """Add the column ``span_count``: the number of spans in the trace."""
        return self._with_trace_column(
            "span_count", F.array_size("spans").cast("bigint"), F.count("*")
        )

    def above_marks(self, is_marked: SpanExpression) -> DataFrame:
        """Return the marked spans and their ancestors, with ``trace_id`` and their fields.

        ``marks`` counts the marked spans in each span's subtree, once each even in a cycle. ``nearest`` is the
        closest of them, as ``struct(hops, span_id)``; ties are broken by lowest id.
        """
        spans = F.col("spans")

        def build_ancestor_entries(span: Column, span_index: Column) -> Column:
            def build_entry(index: Column, hops: Column) -> Column:
                origin = F.struct(*alias_columns(hops=hops, span_id=span["span_id"]))
                return F.struct(*alias_columns(span=F.get(spans, index), origin=origin))

            return F.when(
                is_marked(span), F.transform(_ancestor_path(span_index), build_entry)
            )

        ancestor_entries = F.flatten(
            F.array_compact(F.transform(spans, build_ancestor_entries))
        )
        exploded = self.packed.select("trace_id", F.inline(ancestor_entries))
        ancestors = (
            exploded.select("trace_id", "span.*", "origin")
            .groupBy("trace_id", *self.fields)
            .agg(*alias_columns(marks=F.count("*"), nearest=F.min("origin")))
        )
        if self.spread is None:
            return ancestors
        return ancestors.unionByName(
            self._spread_above_marks(is_marked).select(*ancestors.columns)
        )

    def _spread_above_marks(self, is_marked: SpanExpression) -> DataFrame:
        folded_forest = self if self.ascent else self.with_depth()
        marked_spans = folded_forest.spread.filter(is_marked(F.struct(*self.fields)))
        marked_nodes = marked_spans.select("trace_id", F.col("span_id").alias("node"))
        subtree_counts = count_subtree_marks(
            folded_forest.ascent, marked_nodes, ["trace_id"], parent="parent_span_id"
        ).select(
            "trace_id",
            F.col("node").alias("span_id"),
            "marks",
            F.struct("nearest.hops", F.col("nearest.node").alias("span_id")).alias(
                "nearest"
            ),
        )
        return folded_forest.spread.join(subtree_counts, list(schemas.SPAN_KEY))

    def _with_trace_column(
        self, name: str, array_expr: Column, agg_expr: Column
    ) -> Forest:
        forest = replace(self, packed=self.packed.withColumn(name, array_expr))
        if self.spread is None:
            return forest
        per_trace = materialize(
            self.spread.groupBy("trace_id").agg(agg_expr.alias(name))
        )
        return replace(
            forest,
            spread=lookup_join(
                self.spread, per_trace, ["trace_id"], "inner", ["span_id"]
            ),
        )

    def _trace_columns(self) -> list[str]:
        return [
            name for name in self.packed.columns if name not in ("spans", "parents")
        ]


def _ancestor_path(index: Column) -> Column:
    """Return the indexes from a packed span up to its root, or once around its cycle, using pointer doubling."""

    def double_path(acc: Column, _: Column) -> Column:
        def follow_pointers(indexes: Column) -> Column:
            return F.transform(indexes, lambda start: F.get(acc["jumps"], start))

        return F.struct(
            *alias_columns(
                path=F.concat(acc["path"], follow_pointers(acc["path"])),
                jumps=follow_pointers(acc["jumps"]),
            )
        )

    iterations = F.array_repeat(
        F.lit(0), F.ceil(F.log2(F.array_size("parents"))).cast("int")
    )
    initial = F.struct(
        *alias_columns(path=F.array(index).cast("array<int>"), jumps=F.col("parents"))
    )
    return F.aggregate(
        iterations,
        initial,
        double_path,
        lambda acc: F.array_compact(F.array_distinct(acc["path"])),
    )


def _split_by_size(
    rows: DataFrame, limit: int, sizes: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    sizes = rows.groupBy("trace_id").count() if sizes is None else sizes
    oversized = sizes.filter(F.col("count") > limit).select("trace_id")
    # Without orderBy, take() would scan partitions incrementally over several jobs to find these few rows.
    oversized_ids = [
        row.trace_id
        for row in oversized.orderBy("trace_id").take(MAX_LISTED_TRACES + 1)
    ]
    if not oversized_ids:
        return rows, None
    if len(oversized_ids) <= MAX_LISTED_TRACES:
        is_large = F.col("trace_id").isin(oversized_ids)
        return rows.filter(~is_large), rows.filter(is_large)
    oversized = materialize(oversized)
    return (
        lookup_join(rows, oversized, ["trace_id"], "left_anti", ["receipt_id"]),
        lookup_join(rows, oversized, ["trace_id"], "left_semi", ["receipt_id"]),
    )


def _pack_traces(deliveries: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Collect each trace into one row, sorting by span and receipt id to keep only each span's first delivery."""

    def is_first_delivery(delivery: Column, index: Column) -> Column:
        return ~F.get("copies", index - 1)["span_id"].eqNullSafe(delivery["span_id"])

    sorted_deliveries = F.sort_array(
        F.collect_list(F.struct("span_id", "receipt_id", *value_columns))
    )
    spans = F.transform(
        F.filter("copies", is_first_delivery),
        lambda delivery: delivery.dropFields("receipt_id"),
    )
    traces = (
        deliveries.groupBy("trace_id")
        .agg(sorted_deliveries.alias("copies"))
        .select("trace_id", spans.alias("spans"))
    )
    return traces.withColumn(
        "parents", F.transform("spans", lambda span: _index_of(span["parent_span_id"]))
    )


def _index_of(span_id: Column) -> Column:
    """Find the index of ``span_id`` in the sorted ``spans`` array by binary search; null if not found."""

    def id_at(index: Column) -> Column:
        return F.get("spans", index)["span_id"]

    def advance(lower_bound: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            id_at(lower_bound + stride - 1) < span_id, lower_bound + stride
        ).otherwise(lower_bound)

    exponents = F.sequence(F.log2(F.array_size("spans")).cast("int"), F.lit(0))
    return F.aggregate(
        exponents,
        F.lit(0),
        advance,
        lambda index: F.when(id_at(index) == span_id, index),
    )
