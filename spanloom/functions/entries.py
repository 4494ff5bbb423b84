"""Helpers for ordered key/value arrays, such as message headers and span attributes.

These are arrays rather than maps because duplicate keys are allowed. Lookups return the last entry for a key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName, to_column
from spanloom.functions.text import as_bytes


def position_from_end(entries: ColumnOrName, key: Column | str) -> Column:
    """Return the 1-based position of the key's last entry, counted from the end, or 0 if the key is missing."""
    return F.array_position(F.reverse(to_column(entries)["key"]), key).cast("int")


def last_entry(entries: ColumnOrName, key: Column | str) -> Column:
    """Return the last entry with exactly this key, or null. Avoids higher-order functions to preserve codegen."""
    return F.get(entries, F.array_size(entries) - position_from_end(entries, key))


def explode_last_entries(
    df: DataFrame, entries_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Explode ``entries_col`` into ``key_col`` and ``value_col``, keeping the last entry for each key."""
    exploded = df.withColumn(
        "_keys_backwards", F.reverse(F.col(entries_col)["key"])
    ).select("*", F.posexplode(F.reverse(entries_col)).alias("_index", "_entry"))
    deduplicated = exploded.filter(
        F.array_position("_keys_backwards", F.col("_entry.key")) == F.col("_index") + 1
    )
    other_cols = [name for name in df.columns if name != entries_col]
    return deduplicated.select(
        *other_cols,
        F.col("_entry.key").alias(key_col),
        F.col("_entry.value").alias(value_col),
    )


def entry_count(entries: ColumnOrName) -> Column:
    """Return the number of entries, or 0 for a null array."""
    return F.coalesce(F.array_size(entries), F.lit(0))


def non_null_entries(values: Mapping[str, ColumnOrName]) -> Column:
    """Build an array of string key/value entries, skipping null values."""
    entries = []
    for key, value in values.items():
        entry = F.struct(
            F.lit(key).alias("key"), to_column(value).cast("string").alias("value")
        )
        entries.append(F.array_repeat(entry, to_column(value).isNotNull().cast("int")))
    return F.concat(*entries)


def append_header(headers: ColumnOrName, name: str, value: ColumnOrName) -> Column:
    """Append a header, treating a null array as empty."""
    header = F.struct(F.lit(name).alias("key"), as_bytes(value).alias("value"))
    return F.concat(_headers_or_empty(headers), F.array(header))


def remove_header(headers: ColumnOrName, name: str) -> Column:
    """Remove all headers with exactly this name, preserving the order and bytes of the rest."""
    return F.filter(
        _headers_or_empty(headers), lambda header: ~header["key"].eqNullSafe(name)
    )


def _headers_or_empty(headers: ColumnOrName) -> Column:
    return F.coalesce(to_column(headers), F.array().cast(schemas.HEADERS_TYPE))
