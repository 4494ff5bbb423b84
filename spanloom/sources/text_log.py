"""A distributed text log, used instead of printing from a single process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from spanloom.sources.table import Table

LOG_ENTRY_SCHEMA = "record_id bigint, msg_key string, entry string"


class TextLog(Table):
    """A log stored as UTF-8 JSON Lines, so each entry occupies one line even if it contains line breaks."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LOG_ENTRY_SCHEMA, file_format="json")

    def log(
        self, records: DataFrame, entry: Column, write_id: str | None = None
    ) -> None:
        """Write one entry per decoded record, along with its ``record_id`` and ``msg_key``."""
        self.append(records.withColumn("entry", entry), write_id)
