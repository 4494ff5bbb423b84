"""End-to-end CLI tests that chain jobs through their input and output directories, as a user would."""

import shlex
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.analytics.dependencies import service_edges
from spanloom.cli import main
from spanloom.messaging.archiving import MessageArchive
from spanloom.operators.otlp_encode import pack_spans
from spanloom.sensors.backfill import MergedOutput
from spanloom.sources.consumer import Consumer
from spanloom.sources.dataset import read_table
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.sources.text_log import TextLog
from spanloom.sources.topics import FileTopics
from spanloom.store.assembly import TraceFragments
from spanloom.store.search import search_spans
from spanloom.store.trace_index import TraceIndex
from spanloom.store.trace_store import TraceStore
from tests.compare import assert_same_rows, normalize_rows
from tests.samples import (
    START_US,
    timestamp_at,
    make_df,
    message,
    assign_receipt_ids,
    span,
    make_span_df,
    span_id,
    write_dataset,
)

TICK = {
    "tick_id": 1,
    "sensor_name": "roof",
    "ts": timestamp_at(0),
    "pressure": 1013,
    "temperature": 25,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
    )


def test_pipeline_from_ticks_to_compacted_trace_store(spark, tmp_path, run, capsys):
    write_dataset(tmp_path, {"sensor_ticks": [TICK]})
    run(
        "feed --ticks @sensor_ticks.parquet --to @topics --spans @sent --service feed --checkpoint @1"
    )
    run(
        "merge --from @topics --to @topics --spans @sent --service merge --clock message --send-key --checkpoint @2"
    )
    run(
        "collect --requests otlp:@sent --output @batched --quarantine @bad --checkpoint @3"
    )
    run("store --requests otlp:@batched --store @store --checkpoint @4")
    run("tidy --table @store/blocks --retention 3600")

    output = (
        FileTopics(spark, tmp_path / "topics")
        .read("output-topic")
        .select("msg_key", "msg_value")
    )
    assert normalize_rows(output) == [
        (b"pressure-key", b"PRESSURE|1013|%d" % (START_US // 1000)),
        (b"temperature-key", b"TEMPERATURE|25|%d" % (START_US // 1000)),
    ]
    store = TraceStore(spark, tmp_path / "store")
    assert normalize_rows(store.traces().select("span_count")) == [(3,), (3,)]
    for spans in (store.spans(), store.blocks.read()):
        assert normalize_rows(
            service_edges(spans).select("caller", "callee", "calls")
        ) == [("feed", "merge", 2)]

    run(
        "explore --store @store --service merge --since 2024-01-01 --limit 1 --output @found"
    )
    (matched_trace,) = (
        spark.read.parquet(str(tmp_path / "found"))
        .groupBy("trace_id")
        .count()
        .collect()
    )
    run(f"explore --store @store --trace {matched_trace.trace_id.upper()}")
    assert (
        capsys.readouterr().out.count(matched_trace.trace_id)
        == matched_trace["count"]
        == 3
    )

    run(
        f"backfill --from @topics --table @merged {timestamp_at(0).date()} {timestamp_at(0).date()}"
    )
    assert MergedOutput(spark, tmp_path / "merged").read().count() == 2


def test_spans_in_large_file_get_unique_receipt_ids(spark, tmp_path, run):
    spans = make_span_df(spark, [span(1, 1, attributes=[("k", "v")])]).select(
        "*", F.explode(F.expr("sequence(1, 100000)"))
    )
    documents = pack_spans(
        spans.withColumn("trace_id", F.md5(F.col("col").cast("string"))),
        max_spans=8_192,
    )
    OtlpFiles(spark, tmp_path / "sent").append(documents.coalesce(1))
    run(
        "collect --requests otlp:@sent --output @batched --quarantine @bad --checkpoint @1"
    )
    run("store --requests otlp:@batched --store @store --checkpoint @2")

    stored_spans = TraceStore(spark, tmp_path / "store").blocks.read()
    assert stored_spans.select("receipt_id").distinct().count() == 100_000
    searches = make_df(
        spark,
        [{"search_id": 1, "attr_key": "k", "max_results": 1_000}],
        schemas.SAVED_SEARCH_SCHEMA,
    )
    assert (
        len({row.trace_id for row in search_spans(stored_spans, searches).collect()})
        == 1_000
    )


def test_publish_relay_and_consume(spark, tmp_path, run):
    write_dataset(
        tmp_path, {"input_topic": [message(0, b"message-0", msg_key=b"key-0")]}
    )
    run("publish --messages @input_topic.parquet --to @topics")
    run("relay --from @topics --to @topics --log @relayed --checkpoint @1")
    for group in ("one", "one", "other"):
        run(
            f"consume --from @topics --topic output-topic --group {group} --log @consumed --checkpoint @2"
        )
    assert normalize_rows(TextLog(spark, tmp_path / "relayed").read()) == [
        (0, "key-0", "Consumed message: message-0")
    ]
    assert (
        normalize_rows(TextLog(spark, tmp_path / "consumed").read())
        == [(0, "KEY-0", "Consumed: MESSAGE-0")] * 2
    )


def test_query_keep_and_monitor(spark, tmp_path, run):
    write_dataset(tmp_path, {"spans": assign_receipt_ids([span(1, 1), span(1, 2, 1)])})
    run("query span_latency_histogram --data @ --output @report")
    run("keep blocks --spans @spans.parquet --table @blocks --checkpoint @1")
    run("monitor index --spans @blocks --table @index --checkpoint @2")
    run("keep fragments --spans @blocks --table @fragments --checkpoint @3")
    assert (
        TraceFragments(spark, tmp_path / "fragments").summaries().first().span_count
        == 2
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().span_count == 2
    assert TraceIndex(spark, tmp_path / "index").read().first().span_count == 2


def test_archive_respects_group_start_policy_and_batch_limit(spark, tmp_path, run):
    def append_messages(*offsets):
        for offset in offsets:
            record = message(
                offset,
                b"\xff",
                partition_no=offset // 4,
                ts=timestamp_at(-offset),
                headers=[("b", None), ("a", b"")],
            )
            write_dataset(tmp_path, {"input_topic": [record]})

    for offsets in ([1, 2], [3, 4], []):
        append_messages(*offsets)
        for group in ("earliest", "latest"):
            options = f"--group {group} --start {group} --batch-limit 1 --property client.id=a=b"
            run(
                f"archive --from archive:@ --topics input-topic --archive @copies {options} --checkpoint @1"
            )
    earliest_archive, latest_archive = (
        MessageArchive(spark, tmp_path / "copies", Consumer(group))
        for group in ("earliest", "latest")
    )
    assert_same_rows(
        earliest_archive.read().drop("sent_date"),
        read_table(spark, tmp_path, "input_topic"),
    )
    assert normalize_rows(latest_archive.read().select("log_offset")) == [(3,), (4,)]
    assert len(earliest_archive.history()) == 4


def test_transform_and_split(spark, tmp_path, run):
    late_producer_fields = {
        "kind": "PRODUCER",
        "start_us": START_US + 2_000_000,
        "attributes": [("a", "x"), ("b", ""), (None, "z")],
    }
    write_dataset(
        tmp_path,
        {
            "spans": assign_receipt_ids(
                [
                    span(1, 1),
                    span(1, 2, 1, span_name="noise"),
                    span(1, 3, 2, **late_producer_fields),
                ]
            )
        },
    )
    run("transform --spans @spans.parquet --output @same")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "same")), read_table(spark, tmp_path, "spans")
    )

    rules = """--keep "span_name != 'noise'" --delete-attribute a --hash-attribute b"""
    run(f"transform --spans @same --output @slim {rules}")
    producer_span = (
        spark.read.parquet(str(tmp_path / "slim")).filter("kind = 'PRODUCER'").first()
    )
    assert (producer_span.parent_span_id, producer_span.attributes) == (
        span_id(1),
        [("b", sha256(b"").hexdigest()), (None, "z")],
    )

    run("split --spans @slim --output @once --gap 1")
    run("split --spans @once --output @twice --gap 1")
    split_once, split_twice = (
        spark.read.schema(schemas.SPAN_SCHEMA).parquet(str(tmp_path / name))
        for name in ("once", "twice")
    )
    assert split_once.select("trace_id").distinct().count() == split_once.count() == 2
    assert_same_rows(split_twice, split_once)


def test_keep_blocks_deletes_expired_files(spark, tmp_path, run):
    write_dataset(
        tmp_path,
        {
            "spans": assign_receipt_ids(
                [span(1, 1), span(2, 1, arrival_ts=timestamp_at(120_000_000))]
            )
        },
    )
    run(
        "keep blocks --spans @spans.parquet --table @blocks --retention 60 --grace 0 --checkpoint @1"
    )
    assert normalize_rows(
        spark.read.parquet(str(tmp_path / "blocks")).select("receipt_id")
    ) == [(1,)]
