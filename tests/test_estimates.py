"""Tests that sketch estimates stay within their error bounds."""

import math

from pyspark.sql import functions as F

from spanloom.analytics import queries
from spanloom.analytics.distinct_traces import TraceSketches
from spanloom.functions.times import HOUR
from tests.compare import normalize_rows, run_sql
from tests.samples import START_US, timestamp_at


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, dataset):
    exact_sql = """
        SELECT service, span_name, started::date, list(duration_us ORDER BY duration_us)
        FROM stored_spans WHERE duration_us >= 0 GROUP BY ALL
    """
    durations = {row[:3]: row[3] for row in normalize_rows(run_sql(dataset, exact_sql))}
    estimates = {
        row[:3]: row[3:]
        for row in normalize_rows(queries.approx_latency_quantiles(spark, dataset))
    }
    assert estimates.keys() == durations.keys()
    for group, (count, *quantiles) in estimates.items():
        assert count == len(durations[group]) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count))
            assert (
                durations[group][min_rank - 1]
                <= estimate
                <= durations[group][max_rank - 1]
            )


def test_trace_counts_are_within_five_percent(spark, dataset):
    exact_sql = """
        WITH seen AS (
            SELECT coalesce(service_name, 'unknown_service') AS service, trace_id,
                date_trunc('hour', arrival_ts) AS hour
            FROM spans
        ), hours AS (
            SELECT service, hour, count(*) AS deliveries, count(DISTINCT trace_id) AS traces FROM seen GROUP BY ALL
        )
        SELECT h.*, count(DISTINCT trace_id)
        FROM hours h JOIN seen s ON s.service = h.service AND s.hour BETWEEN h.hour - INTERVAL 23 HOURS AND h.hour
        GROUP BY ALL
    """
    estimates = normalize_rows(queries.approx_distinct_traces(spark, dataset))
    for actual, expected in zip(
        estimates, normalize_rows(run_sql(dataset, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[3:], expected[3:])
        )


def test_stored_sketches_support_multi_day_ranges_and_late_data(spark, tmp_path):
    def make_traces(start_id, end_id, hour):
        arrival_ts = F.timestamp_micros(F.lit(START_US + hour * HOUR))
        columns = {
            "trace_id": F.md5(F.col("id").cast("string")),
            "service_name": F.lit("feed"),
            "arrival_ts": arrival_ts,
        }
        return spark.range(start_id, end_id).withColumns(columns)

    sketches = TraceSketches(spark, tmp_path)
    sketches.add(
        make_traces(0, 60_000, 0)
        .union(make_traces(30_000, 90_000, 50))
        .union(make_traces(-50_000, 0, 72))
    )
    sketches.add(make_traces(50_000, 100_000, 0))
    result = sketches.between(timestamp_at(0), timestamp_at(72 * HOUR)).first()
    assert result.row_count == 170_000 and abs(result.traces - 100_000) < 3_000
