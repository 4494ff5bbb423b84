"""Reports on span latency, arrival delay and concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.functions.spans import arrival_us, end_us, failed, service
from spanloom.functions.times import HOUR, SECOND, floor_to, utc_date, window_start
from spanloom.operators.deliveries import deduplicate_spans
from spanloom.plans.joins import null_safe_join
from spanloom.plans.ordered import top_n_per_key
from spanloom.plans.percentiles import exact_percentiles

LATE_AFTER_US = 10 * SECOND
CONCURRENCY_BUCKET_US = 10 * SECOND

# Bounds the rank error of an approximate percentile to 0.1% of the group size.
SKETCH_ACCURACY = 1_000


def latency_percentiles(deliveries: DataFrame) -> DataFrame:
    """Compute exact percentiles of ``duration_us`` at three grains: per operation, per service and overall.

    Durations are pre-aggregated into counts per operation, and only those counts are rolled up to the coarser grains.
    """
    spans = _spans_with_valid_duration(deliveries, service(), "span_name")
    duration_counts = spans.groupBy("service_name", "span_name", "duration_us").count()
    counts_by_grain = duration_counts.selectExpr(
        """stack(3, 'operation', service_name, span_name, 'service', service_name, '*', 'total', '*', '*')
           AS (grain, service_name, span_name)""",
        "duration_us",
        "count",
    )
    keys = ["grain", "service_name", "span_name"]
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    sums = {"span_count": F.lit(1), "total_us": F.col("duration_us").cast("double")}
    report = exact_percentiles(
        counts_by_grain, keys, "duration_us", percentiles, sums, weight="count"
    )
    return report.select(
        *keys,
        "span_count",
        (F.col("total_us") / F.col("span_count")).alias("mean_us"),
        *percentiles,
    )


def approximate_daily_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate latency percentiles per operation and day, using one bounded-size, mergeable sketch per group."""
    quantiles = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
    keys = ["service_name", "span_name", "start_date"]
    spans = _spans_with_valid_duration(
        deliveries, service(), "span_name", utc_date("start_us").alias("start_date")
    )
    estimates = F.percentile_approx(
        "duration_us", list(quantiles.values()), SKETCH_ACCURACY
    )
    daily_stats = spans.groupBy(*keys).agg(
        *alias_columns(span_count=F.count("*"), estimates=estimates)
    )
    return daily_stats.select(
        *keys,
        "span_count",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def latency_histogram(deliveries: DataFrame) -> DataFrame:
    """Count spans per service, hour and latency bucket; ``upper_us`` is the duration rounded up to a power of two."""
    exponent = F.when(F.col("duration_us") <= 1, 0).otherwise(
        F.length(F.bin(F.col("duration_us") - 1))
    )
    upper_bound = F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent).alias(
        "upper_us"
    )
    spans = _spans_with_valid_duration(
        deliveries, service(), window_start("start_us", HOUR).alias("hour_start")
    )
    buckets = spans.groupBy("service_name", "hour_start", upper_bound).agg(
        F.count("*").alias("span_count")
    )
    cumulative_window = Window.partitionBy("service_name", "hour_start").orderBy(
        "upper_us"
    )
    return buckets.withColumn(
        "cumulative_count", F.sum("span_count").over(cumulative_window)
    )


def slowest_spans(deliveries: DataFrame, count: int = 3) -> DataFrame:
    """Return the slowest spans per operation and hour, as exemplars that link a latency chart to traces."""
    hour = window_start("start_us", HOUR).alias("hour_start")
    spans = deduplicate_spans(deliveries, service(), "span_name", hour, "duration_us")
    keys = ["service_name", "span_name", "hour_start"]
    slowest = top_n_per_key(
        spans, keys, [F.desc("duration_us"), *schemas.SPAN_KEY], count, "slow_rank"
    )
    return slowest.select(*keys, "slow_rank", *schemas.SPAN_KEY, "duration_us")


def arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Compute ingestion delay (span end to first arrival) and redelivery counts per service and day."""
    spans = deduplicate_spans(
        deliveries,
        service(),
        *alias_columns(
            arrival_date=utc_date(arrival_us()), delay_us=arrival_us() - end_us()
        ),
        repeats=F.count("*") - 1,
    )
    is_late = (F.col("delay_us") > LATE_AFTER_US).cast("int")
    return exact_percentiles(
        spans.drop(*schemas.SPAN_KEY),
        ["service_name", "arrival_date"],
        "delay_us",
        percents={"p50_us": 50, "p99_us": 99, "max_us": 100},
        sums={
            "span_count": F.lit(1),
            "redeliveries": F.col("repeats"),
            "late_spans": is_late,
        },
    )


def compare_releases(deliveries: DataFrame) -> DataFrame:
    """Compare each operation's median latency and error rate between consecutive versions, in first-seen order."""
    keys = ["service_name", "span_name", "service_version"]
    spans = _spans_with_valid_duration(deliveries, *keys, "start_us", failed()).dropna(
        subset=keys
    )
    sums = {"span_count": F.lit(1), "errors": F.col("failed").cast("int")}
    outcomes = spans.select(*keys, "duration_us", "failed")
    metrics = exact_percentiles(outcomes, keys, "duration_us", {"p50_us": 50}, sums)
    first_seen = spans.groupBy(*keys).agg(F.min("start_us").alias("debut_us"))
    versions = null_safe_join(metrics, first_seen, keys).withColumn(
        "error_rate", F.col("errors") / F.col("span_count")
    )
    release_window = Window.partitionBy("service_name", "span_name").orderBy(
        "debut_us", "service_version"
    )
    comparison_cols = alias_columns(
        previous_version=F.lag("service_version").over(release_window),
        p50_ratio=F.try_divide("p50_us", F.lag("p50_us").over(release_window)),
        previous_error_rate=F.lag("error_rate").over(release_window),
    )
    return versions.select(
        *keys, "span_count", "error_rate", "p50_us", *comparison_cols
    )


def peak_concurrency(deliveries: DataFrame) -> DataFrame:
    """Find peak concurrency per service and hour, measured at span starts, and when the peak first occurred.

    Runs a sweep line over start and end events, partitioned into short time buckets. Each bucket's peak is relative
    to its initial concurrency, which is then derived from a prefix sum of the earlier buckets' net changes.
    """
    spans = deduplicate_spans(deliveries, service(), "start_us", "duration_us").filter(
        F.col("duration_us") > 0
    )
    events = spans.selectExpr(
        "service_name",
        "stack(2, start_us, 1, start_us + duration_us, -1) AS (at_us, change)",
    )
    deltas = events.groupBy("service_name", "at_us").agg(
        *alias_columns(started=F.count_if(F.col("change") > 0), change=F.sum("change"))
    )
    bucket_window = Window.partitionBy("service_name", "chunk_us").orderBy("at_us")
    running_totals = deltas.withColumn(
        "chunk_us", floor_to("at_us", CONCURRENCY_BUCKET_US)
    ).withColumn("load", F.sum("change").over(bucket_window))
    peak = F.max(
        F.when(
            F.col("started") > 0,
            F.struct("load", (-F.col("at_us")).alias("earliness"), "at_us"),
        )
    )
    aggs = alias_columns(started=F.sum("started"), change=F.sum("change"), peak=peak)
    buckets = running_totals.groupBy("service_name", "chunk_us").agg(*aggs)
    initial_concurrency = F.sum("change").over(
        Window.partitionBy("service_name").orderBy("chunk_us")
    ) - F.col("change")
    bucket_peaks = buckets.withColumns(
        {"load": F.col("peak.load") + initial_concurrency, "at_us": F.col("peak.at_us")}
    )
    hourly_peaks = bucket_peaks.groupBy(
        "service_name", window_start("chunk_us", HOUR).alias("hour_start")
    ).agg(*aggs)
    return hourly_peaks.filter(F.col("started") > 0).select(
        "service_name",
        "hour_start",
        "started",
        *alias_columns(peak_open=F.col("peak.load"), peak_us=F.col("peak.at_us")),
    )


def _spans_with_valid_duration(
    deliveries: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Deduplicate spans, then drop negative durations. The order matters because the first delivery is authoritative."""
    return deduplicate_spans(deliveries, *columns, "duration_us").filter(
        F.col("duration_us") >= 0
    )
