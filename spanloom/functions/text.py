"""Conversions between binary, string and numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName, to_column


def as_text(data: ColumnOrName) -> Column:
    """Decode UTF-8, replacing invalid sequences with U+FFFD so a malformed message cannot fail the job."""
    return F.make_valid_utf8(to_column(data).cast("string"))


def as_bytes(value: ColumnOrName) -> Column:
    """Encode strings as UTF-8 and numbers as decimal strings. Binary values pass through unchanged."""
    return to_column(value).cast("string").cast("binary")


def upper_case(text: ColumnOrName) -> Column:
    """Uppercase with full Unicode case mapping (U+00DF becomes SS). Plain ``upper`` uses the executor's JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def render_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute one value verbatim for each ``{}`` placeholder, rendering nulls as ``null``."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [
            F.coalesce(to_column(value).cast("string"), F.lit("null")),
            F.lit(suffix),
        ]
    return F.concat(*parts)


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check that the pattern matches the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return to_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_strict_int(value: ColumnOrName) -> Column:
    """Parse an optional minus sign followed by 1 to 9 ASCII digits as an int. Return null for anything else."""
    text = to_column(value).cast("string")
    return F.when(is_full_match(text, "-?[0-9]{1,9}"), text.try_cast("int"))
