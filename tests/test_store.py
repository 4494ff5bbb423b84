"""Tests for the data persisted by store jobs, beyond the reports covered by the SQL tests."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.times import DAY, HOUR, MINUTE, SECOND
from spanloom.sources.dataset import read_table, stream_table
from spanloom.sources.folder import Folder
from spanloom.sources.keyed_table import KeyedTable
from spanloom.store import queries
from spanloom.store.assembly import MergedTraces, TraceFragments
from spanloom.store.blocks import SpanBlocks
from spanloom.store.sampling import SampledTraces
from spanloom.store.trace_store import TraceStore
from spanloom.store.upserts import SpanUpsertTable
from spanloom.streaming.runner import Run
from tests.bulky import CONTENT_BYTES, SPAN_COUNT, make_large_deliveries
from tests.compare import assert_same_rows, count_rows, normalize_rows, run_sql
from tests.samples import (
    timestamp_at,
    make_df,
    payload,
    request,
    span,
    make_span_df,
    span_id,
    trace_id,
    make_otlp_span,
    write_dataset,
)


def make_arrivals_df(spark, *rows, first_receipt=0):
    """Build a span DataFrame from (trace, span, arrival time in microseconds) tuples."""
    return make_span_df(
        spark,
        [
            span(trace, n, arrival_ts=timestamp_at(arrival_us))
            for trace, n, arrival_us in rows
        ],
        first_receipt,
    )


def fail(*_):
    raise OSError("storage went away")


def sizes(fragments: TraceFragments) -> list[tuple]:
    return sorted(
        (int(row.trace_id, 16), row.deliveries, row.span_count)
        for row in fragments.summaries().collect()
    )


def test_fragment_is_emitted_when_idle_and_updated_by_late_span(spark, tmp_path):
    fragments = TraceFragments(spark, tmp_path)
    fragments.add(make_arrivals_df(spark, (1, 1, 0), (2, 1, 10 * SECOND)), "first")
    assert sizes(fragments) == []
    fragments.add(
        make_arrivals_df(
            spark, (1, 2, 20 * SECOND), (2, 1, 20 * SECOND), first_receipt=2
        ),
        "second",
    )
    assert sizes(fragments) == [(1, 1, 1)]
    fragments.flush()
    assert sizes(fragments) == [(1, 1, 1), (1, 1, 1), (2, 2, 1)]

    fragments.add(make_arrivals_df(spark, (1, 3, 10 * SECOND), first_receipt=4), "late")
    fragments.flush()
    assert sizes(fragments) == [(1, 3, 3), (2, 2, 1)]
    assert fragments.spans().count() == fragments.written.read().count() == 5


def test_each_span_of_growing_trace_is_written_once(spark, tmp_path):
    fragments = TraceFragments(spark, tmp_path)
    for batch_id in range(20):
        batch_df = make_arrivals_df(
            spark, (1, batch_id, batch_id * SECOND), first_receipt=batch_id
        )
        fragments.add(batch_df, f"batch-{batch_id}")
        if batch_id % 10 == 9:
            fragments.flush()
    assert sizes(fragments) == [(1, 20, 20)] and fragments.written.read().count() == 20


def test_trace_merge_keeps_first_deliveries_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    merged = MergedTraces(spark, tmp_path)
    expected = run_sql(
        awkward_dir, f"SELECT {', '.join(merged.spans.columns)} FROM stored_spans"
    )
    merged.rebuild(read_table(spark, awkward_dir, "spans"))
    assert_same_rows(merged.spans.read(), expected)
    merged.rebuild(merged.spans.read())
    assert_same_rows(merged.spans.read(), expected)


def test_blocks_preserve_rows_and_each_file_belongs_to_one_block(
    spark, awkward_dir, tmp_path
):
    deliveries_df = read_table(spark, awkward_dir, "spans")
    blocks = SpanBlocks(spark, tmp_path)
    blocks.add(deliveries_df)
    assert_same_rows(blocks.read().select(*deliveries_df.columns), deliveries_df)
    file_windows_df = (
        blocks.read()
        .select(F.input_file_name(), F.floor(F.unix_seconds("arrival_ts") / 300))
        .distinct()
    )
    assert file_windows_df.count() == len(blocks.read().inputFiles())


def test_large_block_is_split_into_files_within_size_limit(spark, tmp_path):
    padding = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.lit(30)), lambda n: F.md5(F.concat_ws("-", "id", n))
        ),
        "",
    )
    base_df = make_span_df(spark, [span(1, 1)]).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(500)))
    )
    blocks = SpanBlocks(spark, tmp_path, max_file_bytes=100_000)
    blocks.add(
        base_df.withColumns({"receipt_id": F.col("id"), "status_message": padding})
    )
    file_sizes = [
        Path(urlparse(uri).path).stat().st_size for uri in blocks.read().inputFiles()
    ]
    assert len(file_sizes) > 3 and 50_000 < max(file_sizes) <= 100_000


def test_all_writers_limit_file_size_with_skewed_span_sizes(spark, tmp_path):
    def get_max_file_size():
        file_rows = blocks.read().select(F.input_file_name()).distinct().collect()
        return max(Path(urlparse(uri).path).stat().st_size for uri, in file_rows)

    padding = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.lit(250)), lambda n: F.md5(F.concat_ws("-", "id", n))
        ),
        "",
    )
    base_df = make_span_df(
        spark, [span(1, 1, arrival_ts=timestamp_at(HOUR))]
    ).withColumn("id", F.explode(F.expr("sequence(1, 21000)")))
    large_attributes = F.array(
        F.struct(F.lit("stack").alias("key"), padding.alias("value"))
    )
    column_overrides = {
        "receipt_id": F.col("id"),
        "trace_id": F.md5(F.greatest("id", F.lit(1_000)).cast("string")),
        "span_id": F.hex("id"),
        "attributes": F.when(F.col("id") <= 1_000, large_attributes),
    }
    blocks = SpanBlocks(spark, tmp_path)
    blocks.add(
        base_df.withColumns(column_overrides)
        .drop("id")
        .unionByName(make_arrivals_df(spark, (9, 9, 0)))
    )
    max_file_sizes = [get_max_file_size()]
    blocks.compact()
    max_file_sizes.append(get_max_file_size())
    blocks.expire(timedelta(minutes=1))
    assert all(
        500_000 < size < 1_100_000 for size in [*max_file_sizes, get_max_file_size()]
    )
    assert blocks.read().count() == 21_000


def test_block_period_must_evenly_divide_an_hour(spark, tmp_path):
    with pytest.raises(ValueError, match="divide an hour"):
        SpanBlocks(spark, tmp_path, timedelta(minutes=7))


def test_compaction_supersedes_blocks_of_completed_hours_and_merges_late_spans(
    spark, tmp_path
):
    blocks = SpanBlocks(spark, tmp_path)
    blocks.add(
        make_arrivals_df(
            spark, (1, 1, 0), (1, 1, 7 * MINUTE), (1, 1, HOUR), (1, 1, HOUR + 1)
        )
    )
    blocks.compact(before=timestamp_at(HOUR + 30 * MINUTE))
    assert normalize_rows(blocks.read().select("receipt_id")) == [(0,), (2,), (3,)]
    assert [
        blocks.superseded_files(timedelta(hours=hours)).count() for hours in (1, 0)
    ] == [0, 2]

    blocks.add(
        make_arrivals_df(spark, (1, 1, 9 * MINUTE), (1, 2, 9 * MINUTE), first_receipt=4)
    )
    blocks.compact()
    assert normalize_rows(blocks.read().select("receipt_id")) == [(0,), (2,), (5,)]
    history = blocks.history()
    blocks.compact()
    assert blocks.history() == history


def test_expiry_is_off_by_default_drops_whole_traces_and_is_idempotent(spark, tmp_path):
    blocks = SpanBlocks(spark, tmp_path)
    blocks.add(
        make_arrivals_df(
            spark, (1, 1, 0), (1, 2, DAY - 1), (2, 1, 0), (2, 2, DAY), (3, 1, 3 * DAY)
        )
    )
    blocks.expire()
    assert blocks.read().count() == 5
    blocks.expire(timedelta(days=2))
    assert normalize_rows(blocks.read().select("receipt_id")) == [(2,), (3,), (4,)]
    history = blocks.history()
    blocks.expire(timedelta(days=2))
    assert blocks.history() == history


@pytest.mark.parametrize(
    "failing", [(Folder, "rename"), (Folder, "remove_file")], ids=["commit", "deletion"]
)
@pytest.mark.parametrize(
    "upkeep, left",
    [
        (SpanBlocks.compact, [0, 2, 3]),
        (partial(SpanBlocks.expire, retention=timedelta(days=1)), [2, 3]),
    ],
    ids=["compaction", "expiry"],
)
def test_interrupted_maintenance_keeps_table_consistent_and_retry_deletes_files(
    spark, tmp_path, monkeypatch, failing, upkeep, left
):
    def collect_receipt_ids(df):
        return sorted(row.receipt_id for row in df.collect())

    blocks = SpanBlocks(spark, tmp_path / "a table")
    blocks.add(
        make_arrivals_df(
            spark, (1, 1, 0), (1, 1, 7 * MINUTE), (2, 1, 0), (2, 2, 3 * DAY)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*failing, fail)
        upkeep(blocks, grace=timedelta(0))
    assert collect_receipt_ids(blocks.read()) in ([0, 1, 2, 3], left)
    upkeep(blocks, grace=timedelta(0))
    assert (
        collect_receipt_ids(blocks.read())
        == collect_receipt_ids(spark.read.parquet(blocks.folder.path))
        == left
    )


def test_trace_lookup_prunes_partitions_to_candidate_blocks(spark, tmp_path):
    requests = [
        request(n, payload(make_otlp_span(n % 30 + 1, n + 1)), n * 10 * MINUTE)
        for n in range(60)
    ]
    store = TraceStore(spark, tmp_path / "store")
    stream_df = stream_table(
        spark, write_dataset(tmp_path, {"span_requests": requests}), "span_requests"
    )
    store.follow(stream_df, Run(tmp_path / "run")).awaitTermination()
    lookup_ids_df = spark.createDataFrame([(trace_id(3),)], "trace_id string")
    empty_searches_df = make_df(spark, [], schemas.SAVED_SEARCH_SCHEMA)
    for _ in range(2):
        scanned_df = store.blocks_for(lookup_ids_df)
        assert (
            "PartitionFilters: []"
            not in scanned_df._jdf.queryExecution().executedPlan().toString()
        )
        assert scanned_df.select("block").distinct().count() == 2
        assert normalize_rows(
            store.explore(lookup_ids_df, empty_searches_df).select("span_id")
        ) == [(span_id(3),), (span_id(33),)]
        store.blocks.compact()


def test_request_is_upserted_once_after_interrupted_merge(spark, tmp_path, monkeypatch):
    table = SpanUpsertTable(spark, tmp_path)
    table.load(make_span_df(spark, [span(1, 1, span_name="stored")] * 2))
    payloads = {
        5: payload(
            make_otlp_span(1, 1, name="other"), make_otlp_span(1, 2, name="new")
        ),
        6: payload(make_otlp_span(1, 2)),
    }
    requests_df = make_df(
        spark,
        [request(request_id, body) for request_id, body in payloads.items()],
        schemas.SPAN_REQUEST_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "commit", fail)
        table.merge(requests_df)
    table.merge(requests_df.filter("request_id = 5"))
    table.merge(requests_df)
    merged_df = table.spans.read().select("origin", "span_name", "deliveries")
    assert normalize_rows(merged_df) == [
        ("inserted", "new", 2),
        ("stored", "stored", 3),
    ]


def test_sampling_stores_all_spans_of_sampled_traces_only(spark, awkward_dir, tmp_path):
    sample = SampledTraces(spark, tmp_path)
    sample.rebuild(read_table(spark, awkward_dir, "spans"))
    span_counts_df = (
        sample.spans.read().groupBy("trace_id").agg(F.count("*").alias("span_count"))
    )
    assert_same_rows(
        span_counts_df, sample.traces.read().select("trace_id", "span_count")
    )


def test_block_filters_have_no_false_negatives_and_few_false_positives(spark, dataset):
    candidates = normalize_rows(queries.approx_trace_block_lookup(spark, dataset))
    trace_hours_sql = "SELECT DISTINCT trace_id, date_trunc('hour', arrival_ts) AS hour_start FROM spans"
    true_matches = set(
        normalize_rows(
            run_sql(dataset, f"{trace_hours_sql} JOIN asked_traces USING (trace_id)")
        )
    )
    pair_count = count_rows(dataset, "asked_traces") * count_rows(
        dataset, f"(SELECT DISTINCT hour_start FROM ({trace_hours_sql}))"
    )
    assert true_matches <= set(candidates) and len(set(candidates)) == len(candidates)
    assert (
        len(candidates) - len(true_matches)
        <= 0.02 * (pair_count - len(true_matches)) + 5
    )


def test_compaction_shuffles_span_content_once(spark, tmp_path, shuffled_bytes):
    blocks = SpanBlocks(spark, tmp_path / "blocks")
    blocks.add(make_large_deliveries(spark, tmp_path))
    assert shuffled_bytes(blocks.compact) < 1.25 * CONTENT_BYTES
    assert sorted(row.receipt_id for row in blocks.read().collect()) == list(
        range(SPAN_COUNT)
    )
