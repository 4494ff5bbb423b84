"""Tests for a trace too large to pack: a deep span chain plus a parent cycle with high fan-out."""

import pytest
from pyspark.sql import functions as F

from spanloom.analytics.clocks import skew_adjustments
from spanloom.analytics.errors import sends_with_downstream_errors
from spanloom.analytics.profiles import call_paths, critical_paths
from spanloom.operators.forest import PACK_LIMIT
from spanloom.sources.dataset import read_table
from tests.samples import START_US, assign_receipt_ids, span, span_id, write_dataset

CYCLE = 10**6


@pytest.fixture
def trace_of(spark, tmp_path):
    """Return a trace builder. Chain spans alternate instances, each starting 1 microsecond before its parent and ending 1 after."""

    def build_trace(chain_length: int, fan_out: int):
        rows = [
            span(
                1,
                n,
                n - 1,
                kind="PRODUCER",
                instance_name=str(n % 2),
                start_us=START_US - n,
                duration_us=2 * n,
            )
            for n in range(1, chain_length + 1)
        ]
        rows[-1]["status_code"] = "ERROR"
        rows += [
            span(1, CYCLE + n, CYCLE + (n + 1) % 3, kind="PRODUCER") for n in range(3)
        ]
        rows += [
            span(1, CYCLE + 3 + n, CYCLE, status_code="ERROR", duration_us=10**9)
            for n in range(fan_out)
        ]
        return read_table(
            spark, write_dataset(tmp_path, {"spans": assign_receipt_ids(rows)}), "spans"
        )

    return build_trace


def test_clock_skew_adjustments_accumulate_along_chain(trace_of):
    adjustments = skew_adjustments(trace_of(PACK_LIMIT, 100)).select(
        "span_id", "shift_us"
    )
    assert sorted(adjustments.collect()) == [
        (span_id(n), n - 1) for n in range(2, PACK_LIMIT + 1)
    ]


def test_critical_path_follows_chain_and_ignores_cycle(trace_of):
    path = critical_paths(trace_of(PACK_LIMIT, 100)).select(
        "step_no", "span_id", "share_us"
    )
    expected_shares_us = [-1] * (PACK_LIMIT - 1) + [2 * PACK_LIMIT]
    assert sorted(path.collect()) == [
        (step, span_id(step + 1), share_us)
        for step, share_us in enumerate(expected_shares_us)
    ]


def test_downstream_errors_are_found_at_any_depth_and_counted_once_in_cycles(trace_of):
    actual = sends_with_downstream_errors(trace_of(5_000, 5_000)).drop(
        "trace_id", "span_name"
    )
    expected_chain_rows = [
        (span_id(n), 1, 5_000 - n, span_id(5_000)) for n in range(1, 5_000)
    ]
    expected_cycle_rows = [
        (span_id(CYCLE + n), 5_000, n + 1, span_id(CYCLE + 3)) for n in range(3)
    ]
    assert sorted(actual.collect()) == expected_chain_rows + expected_cycle_rows


def test_call_paths_are_complete_and_exclude_cycle_descendants(trace_of):
    paths = call_paths(trace_of(600, 30_000)).select(
        "depth", F.length("call_path"), "span_count"
    )
    assert sorted(paths.collect()) == [
        (depth, len(" > ".join(["feed:work"] * (depth + 1))), 1) for depth in range(600)
    ]
