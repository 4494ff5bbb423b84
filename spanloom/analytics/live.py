"""Streaming metrics and alerts over spans.

Each job deduplicates redelivered spans and maintains a table that reflects all the data processed
so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import arrival_us, failed, service
from spanloom.functions.times import HOUR, floor_div, to_micros, window_start
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.table import COMMIT_COLUMN, Table
from spanloom.sources.time_log import TimeIndexedTable, period_of
from spanloom.streaming.copies import start_deduplicated_span_stream
from spanloom.streaming.runner import Run

SPAN_METRIC_SCHEMA = """
    service_name string, span_name string, kind string, window_start timestamp,
    span_count bigint, error_spans bigint, total_us bigint, max_us bigint
"""
PUBLISH_SCHEMA = """
    trace_id string, span_id string, service_name string, span_name string, arrival_ts timestamp,
    send_failed boolean
"""
ALERT_SCHEMA = "service_name string, opened_hour timestamp, closed_hour timestamp, error_spans bigint, peak_rate double"


class SpanMetrics(KeyedTable):
    """Rate, error and duration (RED) metrics per operation, windowed by span start time."""

    def __init__(
        self, spark: SparkSession, path: str, window: timedelta = timedelta(minutes=5)
    ):
        keys = ["service_name", "span_name", "kind", "window_start"]
        super().__init__(spark, path, SPAN_METRIC_SCHEMA, keys, merge=_merge_metrics)
        self.window_us = to_micros(window)

    def follow(self, deliveries: DataFrame, run_config: Run) -> StreamingQuery:
        """Start a query that merges each micro-batch's new spans into the windowed metrics."""
        metric_cols = alias_columns(
            window_start=window_start("start_us", self.window_us),
            error_spans=failed().cast("int"),
            total_us=F.col("duration_us"),
            max_us=F.col("duration_us"),
            span_count=F.lit(1),
        )

        def upsert_metrics(spans: DataFrame, write_id: str) -> None:
            self.upsert(_merge_metrics(spans.groupBy(*self.keys)), write_id)

        return start_deduplicated_span_stream(
            deliveries,
            [service(), "span_name", "kind", *metric_cols],
            run_config,
            upsert_metrics,
            self,
        )


class UnconsumedPublishes:
    """Tracks PRODUCER spans with no CONSUMER child arriving within ``timeout`` before or after their own arrival."""

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(minutes=5)
    ):
        self.patience_us = to_micros(timeout)
        self.seen = TimeIndexedTable(
            spark,
            f"{path}/seen",
            f"{PUBLISH_SCHEMA}, kind string, parent_span_id string",
            "arrival_ts",
        )
        self.table = KeyedTable(
            spark,
            f"{path}/publishes",
            f"{PUBLISH_SCHEMA}, answered boolean",
            schemas.SPAN_KEY,
        )

    def follow(self, deliveries: DataFrame, run_config: Run) -> StreamingQuery:
        """Start a query that records unmatched publishes and marks them consumed if a consumer span arrives in time."""
        columns = [
            "service_name",
            "span_name",
            "arrival_ts",
            failed().alias("send_failed"),
            "kind",
            "parent_span_id",
        ]
        return start_deduplicated_span_stream(
            deliveries, columns, run_config, self._match, self.seen
        )

    def unanswered(self) -> DataFrame:
        """Return publishes with no matching consumer span, including those that have not timed out yet."""
        return self.table.read().filter(~F.col("answered")).drop("answered")

    def overdue(self) -> DataFrame:
        """Return the publishes to alert on: still unmatched after the latest arrival time has passed their deadline."""
        periods = [period for period in map(period_of, self.seen.history()) if period]
        latest_arrival_us = max((period.last_us for period in periods), default=0)
        return self.unanswered().filter(
            arrival_us() + self.patience_us < latest_arrival_us
        )

    def _match(self, batch: DataFrame, write_id: str) -> None:
        commit = self.seen.record(
            batch.filter(F.col("kind").isin("PRODUCER", "CONSUMER")), write_id
        )
        period = period_of(commit)
        if period is None:
            return
        candidates = self.seen.during(period.widened(self.patience_us)).withColumn(
            "is_new", F.col(COMMIT_COLUMN) == commit.name
        )
        # A bucket is no wider than the timeout, so matching only needs its earliest and latest consumer arrivals.
        time_bucket = floor_div(arrival_us(), max(1, self.patience_us)).alias("slot")
        consumer_arrivals = (
            candidates.filter(F.col("kind") == "CONSUMER")
            .groupBy("trace_id", F.col("parent_span_id").alias("span_id"), time_bucket)
            .agg(
                *alias_columns(
                    first_us=F.min(arrival_us()),
                    last_us=F.max(arrival_us()),
                    any_new=F.bool_or("is_new"),
                )
            )
        )
        within_timeout = arrival_us().between(
            F.col("first_us") - self.patience_us, F.col("last_us") + self.patience_us
        )
        publishes = (
            candidates.filter(F.col("kind") == "PRODUCER")
            .join(consumer_arrivals, list(schemas.SPAN_KEY), "left")
            .groupBy(*self.table.columns[:-1], "is_new")
            .agg(
                *alias_columns(
                    answered=F.count_if(within_timeout) > 0,
                    just_answered=F.count_if(within_timeout & F.col("any_new")) > 0,
                )
            )
        )
        has_changed = F.when(F.col("is_new"), ~F.col("answered")).otherwise(
            F.col("just_answered")
        )
        self.table.upsert(publishes.filter(has_changed), write_id)


@dataclass(frozen=True)
class AlertRule:
    """Error-rate thresholds with hysteresis: alerts close at a much lower rate than they open, to prevent flapping."""

    open_rate: float = 0.10
    close_rate: float = 0.03
    min_spans: int = 20

    def alerts(self, hourly_counts: DataFrame) -> DataFrame:
        """Derive alerts from each service's hourly ``span_count`` and ``error_spans``."""
        error_rate = F.col("error_spans") / F.col("span_count")
        service_window = Window.partitionBy("service_name").orderBy("hour_start")
        target_state = F.when(error_rate >= self.open_rate, True).when(
            error_rate < self.close_rate, False
        )
        is_open = F.col("is_open")
        was_open = F.col("was_open")
        states = (
            hourly_counts.filter(F.col("span_count") >= self.min_spans)
            .withColumn(
                "is_open",
                F.last(target_state, ignorenulls=True)
                .over(service_window)
                .eqNullSafe(True),
            )
            .withColumn("was_open", F.lag(is_open, default=False).over(service_window))
            .withColumn(
                "opened_hour",
                F.max(F.when(is_open & ~was_open, F.col("hour_start"))).over(
                    service_window
                ),
            )
        )
        aggs = alias_columns(
            closed_hour=F.min(F.when(~is_open, F.col("hour_start"))),
            error_spans=F.sum(F.when(is_open, F.col("error_spans"))),
            peak_rate=F.max(F.when(is_open, error_rate)),
        )
        return (
            states.filter(is_open | was_open)
            .groupBy("service_name", "opened_hour")
            .agg(*aggs)
        )


class ErrorAlerts:
    """Error-rate alerts per service.

    Alerts are recomputed from persisted hourly counts, a few thousand rows per service per year. Open alerts
    therefore survive a restart, and late-arriving spans can still update past hours.
    """

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule = AlertRule()):
        counts_schema = "service_name string, hour_start timestamp, span_count bigint, error_spans bigint"
        self.hours = KeyedTable(
            spark,
            f"{path}/hours",
            counts_schema,
            ["service_name", "hour_start"],
            _sum_counts,
        )
        self.alerts = Table(spark, f"{path}/alerts", ALERT_SCHEMA)
        self.rule = rule

    def follow(self, deliveries: DataFrame, run_config: Run) -> StreamingQuery:
        """Start a query that counts each micro-batch's new spans by arrival hour and recomputes the alerts."""
        metric_cols = alias_columns(
            hour_start=window_start(arrival_us(), HOUR),
            error_spans=failed().cast("int"),
        )

        def update_alerts(spans: DataFrame, write_id: str) -> None:
            self.hours.upsert(
                _sum_counts(
                    spans.withColumn("span_count", F.lit(1)).groupBy(*self.hours.keys)
                ),
                write_id,
            )
            self.alerts.replace(
                self.alerts.snapshot(),
                self.rule.alerts(self.hours.read()),
                write_id=write_id,
            )

        return start_deduplicated_span_stream(
            deliveries, [service(), *metric_cols], run_config, update_alerts, self.hours
        )


def _sum_counts(rows: GroupedData) -> DataFrame:
    return rows.agg(
        *alias_columns(span_count=F.sum("span_count"), error_spans=F.sum("error_spans"))
    )


def _merge_metrics(rows: GroupedData) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("span_count", "error_spans", "total_us")
    ]
    return rows.agg(*sums, F.max("max_us").alias("max_us"))
