"""Tests for read, write and shuffle volume in the sensor tick-to-trace pipeline."""

import gzip
import json

import pytest

from spanloom import schemas
from spanloom.operators import forest
from spanloom.operators.forest import Forest
from spanloom.sensors.flow import SensorPipeline
from spanloom.sources import otlp_files
from spanloom.sources.dataset import read_table
from spanloom.sources.otlp_files import OtlpFiles
from tests.compare import assert_same_rows, normalize_rows
from tests.samples import (
    timestamp_at,
    make_df,
    span,
    make_span_df,
    span_id,
    trace_id,
    write_dataset,
)

TICK_COUNT = 1_000


def make_tick(tick_id: int | None, pressure: int | None = 1_000) -> dict:
    return {"tick_id": tick_id, "ts": timestamp_at(0), "pressure": pressure}


def test_documents_are_written_as_small_compressed_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(otlp_files, "DOCUMENTS_PER_FILE", 2)
    OtlpFiles(spark, tmp_path).export(
        make_span_df(spark, [span(n, n) for n in range(1, 501)]).coalesce(1),
        max_spans=100,
    )
    compressed = [file.read_bytes() for file in tmp_path.rglob("part-*")]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert sorted(
        len([json.loads(line) for line in text.splitlines()]) for text in decompressed
    ) == [1, 2, 2]
    assert 5 * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_uncompressed_documents_from_earlier_runs_are_readable(spark, tmp_path):
    files = OtlpFiles(spark, tmp_path)
    files.export(make_span_df(spark, [span(1, 1)]))
    files.append(files.read(), options={"compression": "none"})
    assert [row.span_id for row in files.read_spans().collect()] == [span_id(1)] * 2


@pytest.mark.parametrize("pack_limit", [2, 100])
def test_describe_matches_left_join(spark, monkeypatch, pack_limit):
    monkeypatch.setattr(forest, "PACK_LIMIT", pack_limit)
    trees = Forest.of(
        make_span_df(spark, [span(1, 1), span(1, 3, 1), span(1, 5, 3), span(2, 1)])
    ).with_span_count()
    ids = [
        (trace_id(trace), span_id(span_number))
        for trace in (1, 1, 2, 3)
        for span_number in (None, *range(7))
    ]
    lookup_keys = spark.createDataFrame(
        [*ids, (None, None)], "trace_id string, span_id string"
    )
    assert_same_rows(
        trees.describe(lookup_keys),
        lookup_keys.join(trees.rows(), lookup_keys.columns, "left"),
    )


def test_ticks_and_spans_are_not_rescanned_for_counts(spark, tmp_path, rows_read):
    data_dir = write_dataset(
        tmp_path, {"sensor_ticks": [make_tick(n) for n in range(TICK_COUNT)]}
    )
    pipeline = SensorPipeline(spark, tmp_path / "flow")
    # One scan of the input, three of the new ticks (write ID, spans, messages) and one of the messages to merge.
    assert (
        rows_read(lambda: pipeline.run(read_table(spark, data_dir, "sensor_ticks")))
        // TICK_COUNT
        == 5
    )
    # Each output message is read twice, and each of its three spans once.
    assert rows_read(lambda: pipeline.traced_readings().collect()) // TICK_COUNT == 5


def test_large_trace_stays_unpacked_and_edge_case_ticks_are_traced(
    spark, tmp_path, monkeypatch
):
    def spy_on_describe(trees, lookup_keys, original_describe=Forest.describe):
        unpacked_trace_counts.append(trees.spread.select("trace_id").distinct().count())
        return original_describe(trees, lookup_keys)

    pipeline = SensorPipeline(spark, tmp_path)
    unpacked_trace_counts = []
    monkeypatch.setattr(Forest, "describe", spy_on_describe)
    same_id_ticks = [make_tick(3, pressure) for pressure in range(30)]
    pipeline.run(
        make_df(
            spark,
            [
                make_tick(1),
                make_tick(1),
                make_tick(2, None),
                make_tick(None),
                *same_id_ticks,
            ],
            schemas.SENSOR_TICK_SCHEMA,
        )
    )
    pipeline.topics.publish(
        spark.createDataFrame(
            [(schemas.OUTPUT_TOPIC, 4, b"")], ["topic", "record_id", "msg_value"]
        )
    )
    reading_counts = (
        pipeline.traced_readings().groupBy("tick_id", "span_count", "path").count()
    )
    path = "pressure-topic publish > pressure-topic process > output-topic publish"
    assert normalize_rows(reading_counts) == [
        (1, 3, path, 1),
        (3, 32, path, 30),
        (4, None, None, 1),
        (None, 3, path, 1),
    ]
    assert unpacked_trace_counts == [1]


def test_empty_input_produces_no_readings(spark, tmp_path):
    pipeline = SensorPipeline(spark, tmp_path)
    pipeline.run(make_df(spark, [], schemas.SENSOR_TICK_SCHEMA))
    assert pipeline.traced_readings().collect() == []
