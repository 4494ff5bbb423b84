"""Date-partitioned table of merged sensor output, with support for backfilling a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.times import DAY, utc_date
from spanloom.sensors.merge import merge_readings
from spanloom.sources.table import Table

MERGED_LINE_SCHEMA = (
    "topic string, record_id bigint, sent_date date, line string, run_name string"
)

_EPOCH = date(1970, 1, 1)


class MergedOutput(Table):
    """Tagged lines partitioned by their message's UTC date, each with the name of the run that wrote it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MERGED_LINE_SCHEMA, partition_by=["sent_date"])

    def add(
        self, tagged_messages: DataFrame, run_name: str, write_id: str | None = None
    ) -> None:
        """Append tagged messages."""
        self.append(_to_output_rows(tagged_messages, run_name), write_id)

    def backfill(
        self,
        pressure: DataFrame,
        temperature: DataFrame,
        start_date: date,
        end_date: date,
        run_name: str = "backfill",
    ) -> None:
        """Replay both topics and atomically overwrite the partitions from ``start_date`` to ``end_date`` inclusive.

        Lines are stamped with their message's event time, so the backfill is idempotent. Only that date range
        is read from the topics, and files in other partitions are left untouched.
        """
        start_us = (start_date - _EPOCH).days * DAY
        end_us = ((end_date - _EPOCH).days + 1) * DAY
        in_range = (F.col("ts") >= F.timestamp_micros(F.lit(start_us))) & (
            F.col("ts") < F.timestamp_micros(F.lit(end_us))
        )
        replayed = merge_readings(
            pressure.filter(in_range), temperature.filter(in_range), clock="ts"
        )
        partition_filter = f"sent_date BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
        self.replace(
            self.snapshot(), _to_output_rows(replayed, run_name), where=partition_filter
        )


def _to_output_rows(tagged_messages: DataFrame, run_name: str) -> DataFrame:
    return tagged_messages.withColumns(
        {
            "sent_date": utc_date(F.unix_micros("ts")),
            "line": F.col("msg_value"),
            "run_name": F.lit(run_name),
        }
    )
