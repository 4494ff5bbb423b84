"""OTLP documents stored as JSON Lines. Jobs export their spans here for the next stage to ingest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.operators.otlp_encode import pack_spans, unpack_spans
from spanloom.sources.dataset import Pace, stream_files
from spanloom.sources.folder import Folder
from spanloom.sources.table import Table

EXPORT_BATCH_SPANS = 512
FILE_PROTOCOL = "file"

# Keep files small: gzip is not splittable, so each file is read by a single task.
DOCUMENTS_PER_FILE = 32


class OtlpFiles(Table):
    """A directory of gzipped text files with one export request per line."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "payload string", file_format="text", compression="gzip"
        )

    def export(
        self,
        spans: DataFrame,
        write_id: str | None = None,
        max_spans: int = EXPORT_BATCH_SPANS,
    ) -> None:
        """Write spans as OTLP documents, each with up to ``max_spans`` spans from a single service."""
        self.append(pack_spans(spans, max_spans), write_id)

    def stage(
        self, rows: DataFrame, options: Mapping[str, object] | None = None
    ) -> Folder:
        """Stage the rows with at most ``DOCUMENTS_PER_FILE`` documents per file."""
        return super().stage(
            rows, {"maxRecordsPerFile": DOCUMENTS_PER_FILE, **(options or {})}
        )

    def read_spans(self) -> DataFrame:
        """Read the exported spans in wire format, each with a ``document_id`` valid only for this read."""
        return unpack_spans(
            self.read().withColumn(
                "document_id", F.monotonically_increasing_id().cast("string")
            )
        )

    def read_requests(self) -> DataFrame:
        """Read the documents as export requests, with per-read ids and the current time as ``received_ts``."""
        return _as_requests(
            self.read(), F.monotonically_increasing_id(), F.current_timestamp()
        )

    def stream_requests(self, batch_limit: Pace = Pace()) -> DataFrame:
        """Stream the documents as export requests, with the file modification time as ``received_ts``."""
        lines = stream_files(
            self.spark, f"{self.folder.path}/commit=*", self.schema, batch_limit, "text"
        )
        request_id = F.xxhash64("_metadata.file_name", "payload")
        return _as_requests(
            lines, request_id, F.col("_metadata.file_modification_time")
        )


def _as_requests(
    lines: DataFrame, request_id: Column, received_ts: Column
) -> DataFrame:
    return lines.select(
        *alias_columns(
            request_id=request_id,
            received_ts=received_ts,
            protocol=F.lit(FILE_PROTOCOL),
        ),
        "payload",
    )
