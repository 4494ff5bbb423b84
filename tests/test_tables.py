"""Tests for output tables, topics and scratch space."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.plans.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_path,
    short_lived,
)
from spanloom.sources import table as table_module
from spanloom.sources.consumer import Consumer
from spanloom.sources.folder import Folder
from spanloom.sources.kafka import KafkaTopics, from_kafka, to_kafka
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.table import Table
from spanloom.sources.time_log import TimeRange, TimeIndexedTable
from spanloom.sources.topics import FileTopics
from spanloom.streaming.runner import Run
from tests.compare import normalize_rows
from tests.samples import timestamp_at

SCHEMA = "name string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda **amounts: spark.createDataFrame(
        list(amounts.items()), SCHEMA
    ).coalesce(1)


def test_write_is_idempotent_and_invisible_until_committed(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    table.stage(rows(lost=1))
    assert normalize_rows(table.read()) == []
    table.append(rows(a=1), "once")
    table.append(rows(a=2), "once")
    assert normalize_rows(table.read()) == [("a", 1)]


def test_replace_does_not_affect_other_partitions_later_appends_or_active_readers(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path, SCHEMA, partition_by=["name"])
    table.append(rows(a=1, b=1, c=1))
    original_df = table.read()
    snapshot = table.snapshot()
    table.append(rows(a=3))
    table.replace(snapshot, rows(a=2), where="name IN ('a', 'b')")
    assert normalize_rows(table.read()) == [("a", 2), ("a", 3), ("c", 1)]
    assert normalize_rows(original_df) == [("a", 1), ("b", 1), ("c", 1)]
    table.replace(table.snapshot(), rows(d=4))
    table.replace(table.snapshot(), rows(e=5))
    assert normalize_rows(table.read()) == [("e", 5)]


def test_superseded_files_are_listed_only_after_retention_period(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA, partition_by=["name"])
    table.append(rows(old=1))
    table.replace(table.snapshot(), rows(a=1, b=1))
    table.replace(table.snapshot(), rows(a=2), where="name = 'a'")
    assert table.superseded_files(timedelta(hours=1)).isEmpty()
    partition_folders = sorted(
        Path(file.path).parent
        for file in table.superseded_files(timedelta(0)).collect()
    )
    assert [(folder.parent.name[:17], folder.name) for folder in partition_folders] == [
        ("commit=0000000000", "name=old"),
        ("commit=0000000001", "name=a"),
    ]


def test_deletes_only_files_written_by_this_process(spark, tmp_path, rows, monkeypatch):
    table = Table(spark, tmp_path, SCHEMA)
    other_process_commit = table.append(rows(a=1))
    monkeypatch.setattr(table_module, "_written_by_this_process", set())
    table.append(rows(b=1))
    table.replace(table.snapshot(), rows(c=1))
    table.delete_superseded(timedelta(0))
    assert normalize_rows(spark.read.parquet(str(tmp_path)).select("name")) == [
        ("a",),
        ("c",),
    ]
    assert normalize_rows(table.superseded_files(timedelta(0)).select("commit")) == [
        (other_process_commit.name,)
    ]


def test_replace_preserves_concurrent_append(spark, tmp_path, rows, monkeypatch):
    slow_writer = Table(spark, tmp_path, SCHEMA)
    other_writer = Table(spark, tmp_path, SCHEMA)
    original_rename = Folder.rename
    other_writer.append(rows(a=1))

    def rename_after_concurrent_writes(staged, target):
        monkeypatch.setattr(Folder, "rename", original_rename)
        other_writer.append(rows(b=1))
        other_writer.replace(other_writer.snapshot(), rows(ab=2))
        original_rename(staged, target)

    monkeypatch.setattr(Folder, "rename", rename_after_concurrent_writes)
    slow_writer.append(rows(late=1))
    assert (
        normalize_rows(slow_writer.read())
        == normalize_rows(other_writer.read())
        == [("ab", 2), ("late", 1)]
    )


def test_commit_listing_is_cached_until_another_writer_commits(
    spark, tmp_path, rows, monkeypatch
):
    table = Table(spark, tmp_path, SCHEMA)
    table.append(rows(a=1), "first")
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        for write_id in ("first", "second", "second"):
            table.append(rows(b=1), write_id)
    Table(spark, tmp_path, SCHEMA).append(rows(c=1))
    assert normalize_rows(table.read()) == [("a", 1), ("b", 1), ("c", 1)]


def test_table_stream_reads_each_row_once_and_skips_superseded_rows(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path / "table", SCHEMA, ["name"])
    sink = Table(spark, tmp_path / "copy", SCHEMA)
    table.append(rows(a=1, b=1))
    table.replace(table.snapshot(), rows(a=2), where="name = 'a'")
    for new_amounts in ({"c": 3}, {"d": 4}):
        table.append(rows(**new_amounts))
        table.replace(table.snapshot(), table.read())
        Run(tmp_path / "run").start(
            table.stream(first_commits=2), sink.append
        ).awaitTermination()
    assert normalize_rows(sink.read()) == [("a", 2), ("b", 1), ("c", 3), ("d", 4)]


@pytest.mark.parametrize("adds", [False, True])
def test_keyed_table_compaction_preserves_rows(spark, tmp_path, rows, adds):
    merge_fn = (
        (lambda versions: versions.agg(F.sum("amount").alias("amount")))
        if adds
        else None
    )
    table = KeyedTable(spark, tmp_path, SCHEMA, ["name"], merge_fn)
    table.upsert(
        spark.range(2000).selectExpr("md5(string(id)) AS name", "0 AS amount"), "base"
    )
    for amount in range(1, 6):
        table.upsert(rows(a=amount), f"change-{amount}")
        table.fold(max_commits=3)
    table.upsert(rows(a=1), "change-1")
    assert normalize_rows(table.read().filter("amount > 0")) == [
        ("a", 15 if adds else 5)
    ]
    active_commits = table.snapshot().commits
    assert len(active_commits) <= 3 and active_commits[0].write_id == "base"


def test_time_indexed_table_prunes_commits_and_pushes_down_range_filter(
    spark, tmp_path, rows
):
    table = TimeIndexedTable(spark, tmp_path, "name string, ts timestamp", "ts")
    for write_id, batch_df in {
        "early": rows(a=-5, b=2),
        "empty": rows(),
        "late": rows(c=10, d=20),
    }.items():
        table.record(batch_df.withColumn("ts", F.timestamp_micros("amount")), write_id)
    result_df = table.during(TimeRange(3, 10))
    assert [row.name for row in result_df.collect()] == ["c"]
    assert all(".late." in uri for uri in result_df.inputFiles())
    assert (
        "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,"
        in result_df._jdf.queryExecution().toString()
    )


def test_file_topics_preserve_existing_messages_and_isolate_topics(spark, tmp_path):
    topics = FileTopics(spark, tmp_path / "topics")
    topics.publish(
        spark.createDataFrame(
            [("007", b"x"), ("007-b", b"y")], "topic string, msg_value binary"
        )
    )
    topics.publish(
        spark.createDataFrame(
            [("007", b""), ("007", None)], "topic string, msg_value binary"
        )
    )
    sink = Table(spark, tmp_path / "followed", "topic string, msg_value binary")
    Run(tmp_path / "run").start(topics.stream("007"), sink.append).awaitTermination()
    assert set(normalize_rows(sink.read())) == {
        ("007", b"x"),
        ("007", b""),
        ("007", None),
    }
    assert topics.read("007").select("message_id").distinct().count() == 3
    assert topics.read("unused").isEmpty()


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    topics = FileTopics(spark, tmp_path / "topics")
    sink = Table(spark, tmp_path / "copy", "topic string")
    topics.publish(
        spark.createDataFrame([("a", b"x")], "topic string, msg_value binary")
    )
    for checkpoint in ("one", "one", "other"):
        Run(tmp_path / checkpoint).start(
            topics.stream("a"), sink.append
        ).awaitTermination()
    assert sink.read().count() == 2


def test_kafka_rows_and_options_are_mapped(spark):
    schema = f"""
        key binary, value binary, topic string, partition int, offset long, timestamp timestamp,
        headers {schemas.HEADERS_TYPE}
    """
    records_df = spark.createDataFrame(
        [
            (b"k", b"v", "t", partition, 2**33, timestamp_at(0), None)
            for partition in (0, 1)
        ],
        schema,
    )
    messages_df = from_kafka(records_df)
    assert (
        messages_df.drop("message_id").dtypes
        == spark.createDataFrame([], schemas.MESSAGE_SCHEMA).dtypes
    )
    assert messages_df.select("record_id").distinct().count() == 2
    assert to_kafka(messages_df).first().asDict() == {
        "topic": "t",
        "key": b"k",
        "value": b"v",
        "headers": None,
    }

    topics = KafkaTopics(
        spark, "broker:9092", start="latest", options={"maxOffsetsPerTrigger": "9"}
    )
    expected_options = {
        "subscribe": "t",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "9",
    }
    assert (
        topics.source_options("t", streaming=True).items() >= expected_options.items()
    )
    assert topics.source_options("t", streaming=False)["startingOffsets"] == "earliest"
    assert topics.sink_options()["kafka.acks"] == "all"


def test_consumer_group_and_client_properties_are_passed_to_connector(spark):
    consumer = Consumer(
        "auditors",
        "latest",
        batch_limit=500,
        properties={"security.protocol": "SASL_SSL"},
    )
    options = consumer.open(spark, "kafka://broker:9092", "unused").source_options(
        "t", streaming=True
    )
    assert (
        options.items()
        >= {
            "kafka.bootstrap.servers": "broker:9092",
            "kafka.group.id": "auditors",
            "kafka.security.protocol": "SASL_SSL",
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": "500",
        }.items()
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_folder.removeprefix("file:") in uri for uri in files)


def test_short_lived_deletes_only_results_materialized_in_scope(spark):
    persistent_df = materialize(spark.range(3))
    with short_lived():
        temporary_df = materialize(persistent_df)
    files_exist = [
        {Folder(spark, uri).exists() for uri in df.inputFiles()}
        for df in (persistent_df, temporary_df)
    ]
    assert files_exist == [{True}, {False}]


def test_scratch_path_raises_on_cluster_without_shared_folder():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
