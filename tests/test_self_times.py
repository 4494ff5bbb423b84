"""Tests for self time on skewed data, where one parent has far more children than the others."""

from pyspark.sql import functions as F

from spanloom.analytics.profiles import self_times
from spanloom.operators.deliveries import find_hot_parent_keys
from spanloom.plans import joins


def test_hot_parent_key_does_not_reshuffle_other_spans(
    spark, tmp_path, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(joins, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    root_id = (
        F.when(F.col("id") < 400, 0)
        .otherwise(F.col("id") - F.col("id") % 4)
        .cast("string")
    )
    row_id = F.col("id").cast("string")
    spans_df = spark.range(20_000, numPartitions=2).withColumns(
        {
            "receipt_id": F.col("id"),
            "trace_id": F.md5(root_id),
            "span_id": F.sha1(row_id).substr(1, 16),
            "parent_span_id": F.when(row_id != root_id, F.sha1(root_id).substr(1, 16)),
            "start_us": F.col("id") * 1_000_000,
            "duration_us": F.when(row_id == root_id, 500_000_000)
            .otherwise(2_000_000)
            .cast("bigint"),
        }
    )
    spans_df.write.parquet(str(tmp_path / "spans"))
    # Disable auto-broadcast: span tables large enough to have hot parent keys are never broadcast.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deliveries_df = session.read.parquet(str(tmp_path / "spans"))
    assert find_hot_parent_keys(deliveries_df)
    self_times_df = self_times(deliveries_df)
    rows = []
    assert shuffled_bytes(lambda: rows.extend(self_times_df.collect())) < 150 * 20_000
    expected = {
        (0, 0, 2_000_000),
        (3, 4_000_000, 496_000_000),
        (399, 400_000_000, 100_000_000),
    }
    assert {row[2:] for row in rows} == expected and len(rows) == 20_000
