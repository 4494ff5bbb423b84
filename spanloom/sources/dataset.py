"""Input table readers. A dataset is a directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spanloom import schemas

CACHEABLE_BYTES_PER_CORE = 128 * 1024 * 1024


@dataclass(frozen=True)
class Pace:
    """Maximum ``files`` or ``bytes`` read per micro-batch. ``files`` takes precedence; the default is unlimited."""

    files: int | None = None
    bytes: int | None = None

    @classmethod
    def cacheable(cls, spark: SparkSession, max_files: int | None = None) -> Pace:
        """Limit batches to ``max_files`` if set, or to a size the cluster can cache while processing a backlog."""
        return cls(
            max_files, CACHEABLE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def options(self) -> dict[str, object]:
        """Return the file source options.

        ``maxFileAge`` is overridden because by default Spark ignores files over a week older than the newest one.
        """
        limit = (
            {"maxFilesPerTrigger": self.files}
            if self.files
            else {"maxBytesPerTrigger": self.bytes}
        )
        return {name: value for name, value in limit.items() if value} | {
            "maxFileAge": "36500d"
        }


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_limit: Pace = Pace()
) -> DataFrame:
    """Stream a dataset table, reading existing files first and then new files as they arrive."""
    return stream_files(
        spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name], batch_limit
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_limit: Pace = Pace(),
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file, directory tree or glob as a stream."""
    return spark.readStream.load(
        str(path),
        file_format,
        schema,
        recursiveFileLookup=True,
        **batch_limit.options(),
    )
