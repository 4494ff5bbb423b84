"""Tests for deduplicating wide rows without a full sort."""

import pytest
from pyspark.sql import functions as F

from spanloom.collector.transform import SpanRules, transform_spans
from spanloom.operators.deliveries import deduplicate_spans, deduplicate_full_spans
from spanloom.plans import joins
from spanloom.sources.dataset import read_table
from tests.bulky import CONTENT_BYTES, SPAN_COUNT, make_large_deliveries
from tests.compare import assert_same_rows
from tests.samples import span, make_span_df


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_full_span_deduplication_keeps_first_deliveries_regardless_of_filter_saturation(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    stored_df = read_table(spark, awkward_dir, "spans")
    null_ids_df = make_span_df(
        spark, [span(1, 1, trace_id=None), span(1, 1, span_id=None)]
    )
    deliveries_df = stored_df.unionByName(
        stored_df.filter(F.col("receipt_id") % 7 == 0)
    ).unionByName(null_ids_df)
    assert_same_rows(
        deduplicate_full_spans(deliveries_df),
        deduplicate_spans(deliveries_df).select(*deliveries_df.columns),
    )


def test_transform_finds_duplicates_without_shuffling_span_content(
    spark, tmp_path, shuffled_bytes
):
    deliveries_df = make_large_deliveries(spark, tmp_path)
    results = []
    shuffle_size = shuffled_bytes(
        lambda: results.append(
            transform_spans(deliveries_df, SpanRules("receipt_id > 0"))
        )
    )
    assert shuffle_size < CONTENT_BYTES / 10
    assert results[0].count() == SPAN_COUNT - 1
    assert results[0].filter("receipt_id = 1").first().parent_span_id is None
