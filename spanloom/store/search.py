"""Look up traces by id, run saved searches and build the attribute catalog for search menus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.functions.context import normalize_trace_id
from spanloom.functions.entries import explode_last_entries
from spanloom.functions.spans import end_us
from spanloom.functions.times import MINUTE, floor_to
from spanloom.operators.deliveries import deduplicate_spans, with_parent
from spanloom.operators.forest import Forest
from spanloom.plans.joins import HotKeys, lookup_join, null_safe_join
from spanloom.plans.ordered import MAP_SIDE_RANK_LIMIT, ChunkedOrder, top_n_per_key
from spanloom.plans.scratch import materialize


def asked_traces(lookups: DataFrame) -> DataFrame:
    """Return the distinct ``trace_id`` values parsed from the lookups' ``trace_text``."""
    return (
        lookups.select(normalize_trace_id("trace_text").alias("trace_id"))
        .dropna()
        .distinct()
    )


def build_waterfall(deliveries: DataFrame, trace_ids: DataFrame) -> DataFrame:
    """Return the spans of the given traces, each with its ``offset_us`` from the trace start and its ``depth``."""
    matched = lookup_join(
        deliveries, materialize(trace_ids), ["trace_id"], "left_semi", ["receipt_id"]
    )
    display_cols = ["service_name", "span_name", "duration_us"]
    rows = materialize(
        matched.select(
            *schemas.SPAN_KEY, "receipt_id", "parent_span_id", "start_us", *display_cols
        )
    )
    forest = Forest.of(rows, "start_us", *display_cols).with_depth()
    spans = forest.with_trace_min(
        "trace_start_us", lambda span: span["start_us"]
    ).rows()
    offset = F.col("start_us") - F.col("trace_start_us")
    return spans.select(
        *schemas.SPAN_KEY,
        "parent_span_id",
        *display_cols,
        offset.alias("offset_us"),
        "depth",
    )


def search_traces(deliveries: DataFrame, searches: DataFrame) -> DataFrame:
    """Run ``find_matching_traces`` and add root service and span names, looking up roots only for the results."""
    spans = deduplicate_spans(
        deliveries, "service_name", "span_name", "start_us", "duration_us"
    )
    results = materialize(find_matching_traces(spans, searches))
    roots = _get_earliest_root_spans(deliveries, results)
    return results.join(roots, "trace_id", "left").select(
        *results.columns, "root_service", "root_name"
    )


def find_matching_traces(spans: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the latest traces matching each search that has no attribute filter. ``spans`` must be deduplicated.

    All searches run in a single pass. Each span is exploded into four join keys (service and span name, either
    one alone, or neither), which turns the optional name filters into an equi-join.
    """
    searches = searches.filter(F.col("attr_key").isNull() & (F.col("max_results") > 0))
    searches = searches.withColumn("names", F.struct("service_name", "span_name")).drop(
        "service_name", "span_name"
    )
    wildcard = F.lit(None).cast("string")
    join_keys = [
        F.struct(service.alias("service_name"), name.alias("span_name"))
        for service in (wildcard, F.col("service_name"))
        for name in (wildcard, F.col("span_name"))
    ]
    # Always include the all-wildcard key: it matches each span exactly once, which the trace aggregates rely on.
    filters = searches.select(
        F.explode(F.array("names", join_keys[0])).alias("names")
    ).distinct()
    exploded = spans.withColumn(
        "names", F.explode(F.array_distinct(F.array(*join_keys)))
    )
    aggregates = alias_columns(
        start_us=F.min("start_us"),
        duration_us=F.max(end_us()) - F.min("start_us"),
        span_count=F.count_if(F.col("names") == join_keys[0]),
        passed=F.collect_set("names"),
    )
    traces = (
        lookup_join(exploded, filters, ["names"], "left_semi", schemas.SPAN_KEY)
        .groupBy("trace_id")
        .agg(*aggregates)
    )
    by_filter = traces.withColumn("names", F.explode("passed"))
    candidates = lookup_join(by_filter, searches, ["names"], "inner", ["trace_id"])
    results = _newest(
        candidates.filter(_within_search_bounds()), searches, ["trace_id"]
    )
    return results.select(
        "search_id", "result_no", "trace_id", "start_us", "duration_us", "span_count"
    )


def search_spans(deliveries: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the latest spans matching each search that has an attribute filter.

    Deliveries are matched map-side. Deduplicating to each span's first delivery shuffles only the matches
    and the id columns, never the attribute lists.
    """
    searches = searches.filter(
        F.col("attr_key").isNotNull() & (F.col("max_results") > 0)
    )
    searches = searches.withColumnsRenamed(
        {"service_name": "wanted_service", "span_name": "wanted_name"}
    )
    entries = explode_last_entries(deliveries, "attributes", "attr_key", "found_value")
    equality_filters = {
        "attr_value": "found_value",
        "wanted_service": "service_name",
        "wanted_name": "span_name",
    }
    matches = lookup_join(
        entries, searches, ["attr_key"], "inner", ["receipt_id"]
    ).filter(_within_search_bounds())
    for filter_col, span_col in equality_filters.items():
        matches = matches.filter(
            _optional_filter(filter_col, F.col(filter_col) == F.col(span_col))
        )
    first_deliveries = deliveries.groupBy(*schemas.SPAN_KEY).agg(
        F.min("receipt_id").alias("receipt_id")
    )
    deduplicated = matches.join(first_deliveries, list(schemas.DELIVERY_KEY))
    results = _newest(deduplicated, searches, list(schemas.SPAN_KEY))
    return results.select(
        "search_id",
        "result_no",
        *schemas.SPAN_KEY,
        "start_us",
        "duration_us",
        "found_value",
    )


def build_attribute_catalog(
    deliveries: DataFrame, values_per_key: int = 20
) -> DataFrame:
    """Return each attribute's most frequent values, with exact span and distinct value counts."""
    entries = explode_last_entries(
        deduplicate_spans(deliveries, "attributes"),
        "attributes",
        "attr_key",
        "attr_value",
    )
    by_value = (
        entries.select("attr_key", "attr_value")
        .dropna()
        .groupBy("attr_key", "attr_value")
    )
    counts = by_value.agg(F.count("*").alias("value_spans"))
    top_values = top_n_per_key(
        counts,
        ["attr_key"],
        [F.desc("value_spans"), "attr_value"],
        values_per_key,
        "value_rank",
    )
    totals = counts.groupBy("attr_key").agg(
        *alias_columns(key_spans=F.sum("value_spans"), key_values=F.count("*"))
    )
    return null_safe_join(top_values, totals, ["attr_key"]).select(
        "attr_key", "value_rank", "attr_value", "value_spans", "key_spans", "key_values"
    )


def _optional_filter(filter_col: str, condition: Column) -> Column:
    return F.col(filter_col).isNull() | condition


def _within_search_bounds() -> Column:
    return (
        _optional_filter(
            "min_duration_us", F.col("duration_us") >= F.col("min_duration_us")
        )
        & _optional_filter("from_ts", F.col("start_us") >= F.unix_micros("from_ts"))
        & _optional_filter("to_ts", F.col("start_us") < F.unix_micros("to_ts"))
    )


def _newest(
    matches: DataFrame, searches: DataFrame, tiebreakers: list[ColumnOrName]
) -> DataFrame:
    """Rank each search's matches by descending start time and return the top ``max_results``."""
    sort_cols = [F.desc("start_us"), *tiebreakers]
    max_limit = searches.agg(F.max("max_results")).first()[0] or 1
    if max_limit <= MAP_SIDE_RANK_LIMIT:
        ranked = top_n_per_key(
            matches, ["search_id"], sort_cols, max_limit, "result_no"
        )
    else:
        by_minute = ChunkedOrder(
            ["search_id"], sort_cols, -floor_to("start_us", MINUTE)
        )
        ranked = by_minute.sum_before(matches, F.lit(1), "newer").withColumn(
            "result_no", F.col("newer") + 1
        )
    top_matches = ranked.filter(F.col("result_no") <= F.col("max_results"))
    return top_matches.withColumn("result_no", F.col("result_no").cast("int"))


def _get_earliest_root_spans(deliveries: DataFrame, results: DataFrame) -> DataFrame:
    matched = lookup_join(
        deliveries,
        results.select("trace_id"),
        ["trace_id"],
        "left_semi",
        ["receipt_id"],
    )
    hot_keys = HotKeys.none_within(results.agg(F.max("span_count")).first()[0] or 0)
    spans = deduplicate_spans(
        matched, "parent_span_id", "service_name", "span_name", "start_us"
    )
    roots = with_parent(spans, spans, ["span_id"], hot_keys, "left_anti")
    names = F.struct(
        *alias_columns(root_service=F.col("service_name"), root_name=F.col("span_name"))
    )
    earliest = roots.groupBy("trace_id").agg(
        F.min_by(names, F.struct("start_us", "span_id")).alias("root")
    )
    return earliest.select("trace_id", "root.*")
