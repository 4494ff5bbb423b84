"""Tests for shuffle volume during trace assembly."""

from collections import Counter

import pytest

from spanloom.store import assembly
from spanloom.store.assembly import TraceFragments
from tests.bulky import CONTENT_BYTES, SPAN_COUNT, make_large_deliveries


@pytest.mark.parametrize("small_fragment", [2, 100])
def test_closing_fragments_does_not_shuffle_span_content(
    spark, tmp_path, monkeypatch, shuffled_bytes, small_fragment
):
    monkeypatch.setattr(assembly, "SMALL_FRAGMENT", small_fragment)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        CONTENT_BYTES // spark.sparkContext.defaultParallelism,
    )
    deliveries = make_large_deliveries(session, tmp_path)
    fragments = TraceFragments(session, tmp_path / "fragments")
    assert (
        shuffled_bytes(lambda: fragments.add(deliveries, "batch")) < CONTENT_BYTES / 4
    )

    written_ids = sorted(
        row.receipt_id
        for row in fragments.written.read().select("receipt_id").collect()
    )
    assert written_ids == [
        receipt_id for receipt_id in range(SPAN_COUNT + 1) if receipt_id != 3
    ]
    size_counts = Counter(
        (row.deliveries, row.span_count) for row in fragments.summaries().collect()
    )
    assert size_counts == {(2, 2): SPAN_COUNT // 2 - 2, (1, 1): 1, (3, 2): 1}
