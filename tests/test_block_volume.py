"""Tests for the number of span scans needed to write and compact blocks."""

import pytest
from pyspark.sql import functions as F

from spanloom.functions.times import HOUR, MINUTE, SECOND
from spanloom.sources.dataset import read_table
from spanloom.store import blocks
from spanloom.store.blocks import SpanBlocks
from spanloom.store.queries import compact_span_table
from tests.compare import normalize_rows
from tests.samples import (
    START_US,
    timestamp_at,
    assign_receipt_ids,
    span,
    make_span_df,
    trace_id,
    write_dataset,
)

SPAN_COUNT = 1_000


@pytest.fixture
def steady_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_LANE", SPAN_COUNT // 2)
    return write_dataset(
        tmp_path,
        {
            "spans": assign_receipt_ids(
                [
                    span(n, 1, arrival_ts=timestamp_at(n * SECOND))
                    for n in range(SPAN_COUNT)
                ]
            )
        },
    )


def test_add_scans_once_to_size_blocks_and_once_to_write(
    spark, steady_dir, tmp_path, rows_read
):
    table = SpanBlocks(spark, tmp_path / "blocks")
    assert (
        rows_read(lambda: table.add(read_table(spark, steady_dir, "spans")))
        // SPAN_COUNT
        == 2
    )


def test_write_compact_and_report_take_six_scans(spark, steady_dir, rows_read):
    assert (
        rows_read(lambda: compact_span_table(spark, steady_dir).collect()) // SPAN_COUNT
        == 6
    )


def test_hourly_bucket_count_accounts_for_compacted_and_late_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_LANE", 20)
    table = SpanBlocks(spark, tmp_path)
    for first_receipt_id, count in (0, 40), (40, 1):
        table.add(
            make_span_df(spark, [span(1, n) for n in range(count)], first_receipt_id)
        )
        table.compact()
    assert normalize_rows(
        table.read().agg(F.count("*"), F.count_distinct("block"))
    ) == [(40, 3)]


@pytest.mark.parametrize("rows_per_lane", [2, blocks.ROWS_PER_LANE])
def test_duplicates_and_null_ids_are_counted_only_before_compaction(
    spark, tmp_path, monkeypatch, rows_per_lane
):
    monkeypatch.setattr(blocks, "ROWS_PER_LANE", rows_per_lane)
    duplicates = [
        span(1, 1, arrival_ts=timestamp_at(offset_us))
        for offset_us in (0, 7 * MINUTE, HOUR)
    ]
    null_id_spans = [
        span(2, 1, trace_id=None),
        span(2, 1, span_id=None, arrival_ts=timestamp_at(2 * HOUR)),
    ]
    rows = (
        assign_receipt_ids([*duplicates, *null_id_spans, span(3, 1, arrival_ts=None)])
        * 2
    )
    report = compact_span_table(spark, write_dataset(tmp_path, {"spans": rows}))
    compacted_stats = (1, 1, trace_id(1), trace_id(1))
    assert normalize_rows(report) == [
        (START_US, 2, 6, *compacted_stats),
        (START_US + HOUR, 1, 2, *compacted_stats),
    ]


def test_empty_input_produces_empty_report(spark, tmp_path):
    assert (
        compact_span_table(spark, write_dataset(tmp_path, {"spans": []})).collect()
        == []
    )
