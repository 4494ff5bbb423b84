"""Helpers for running Python functions on executors over size-bounded Arrow slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spanloom.functions.columns import ColumnOrName
from spanloom.llm.columns import text_or_empty, with_struct_fields
from spanloom.plans.scratch import scratch_path
from spanloom.sources.folder import Folder

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def iter_slices(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split string or list arrays on row boundaries, so that each slice exceeds ``SLICE_BYTES`` by at most one row."""
    for values in filter(len, arrays):
        length_func, item_bytes = (
            (pc.list_value_length, 8)
            if pa.types.is_nested(values.type)
            else (pc.binary_length, 1)
        )
        cumulative_bytes = item_bytes * np.cumsum(
            length_func(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1),
            len(values),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield values[start:end]
            # Otherwise Arrow's pool retains the slice's memory, even while the worker is idle between tasks.
            pa.default_memory_pool().release_unused()


def annotate_slices(
    rows: DataFrame,
    input_col: Column,
    fields: str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.StructArray]],
) -> DataFrame:
    """Add the columns in ``fields``. ``func`` takes a task's slices of ``input_col`` and yields a struct per value."""
    _configure_session(rows.sparkSession)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(iter_slices(batches))

    return with_struct_fields(rows, F.arrow_udf(apply_to_slices, fields)(input_col))


def annotate_texts(
    rows: DataFrame, text: ColumnOrName, fields: str, func: Callable[[str], tuple]
) -> DataFrame:
    """Add the columns in ``fields`` by applying ``func`` to each text value. Null text is treated as empty."""
    result_type = to_arrow_struct(fields)

    def apply_to_texts(slices: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for texts in slices:
            yield pa.array([func(value) for value in texts.to_pylist()], result_type)

    return annotate_slices(rows, text_or_empty(text), fields, apply_to_texts)


def map_batches(
    rows: DataFrame,
    fields: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after configuring the session to run this package's code on executors."""
    _configure_session(rows.sparkSession)
    return rows.mapInArrow(func, fields)


def to_arrow_struct(fields: str) -> pa.DataType:
    """Convert a Spark DDL schema string to an Arrow struct type."""
    return to_arrow_type(DataType.fromDDL(fields))


def _configure_session(spark: SparkSession) -> None:
    """Limit Arrow batches to two slices if no size is set (Spark's default suits short rows) and ship the package."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package through the shared scratch directory, so that executors do not need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    folder, _, name = f"{scratch_path(spark, 'code')}.zip".rpartition("/")
    Folder(spark, folder).write_bytes(name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder}/{name}")
    _shipped_app_ids.add(sc.applicationId)
