"""W3C Trace Context helpers for trace ids, span ids and the ``traceparent`` header that propagates them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName, to_column
from spanloom.functions.entries import last_entry
from spanloom.functions.text import is_full_match, render_template

TRACEPARENT = "traceparent"
TRACE_ID_DIGITS = 32
SPAN_ID_DIGITS = 16

_VALID_TRACEPARENT = "00-(?!0{32})[0-9a-f]{32}-(?!0{16})[0-9a-f]{16}-[0-9a-f]{2}"


def get_traceparent(headers: ColumnOrName = "headers") -> Column:
    """Return the last ``traceparent`` header value as a string, without validating it."""
    return last_entry(headers, TRACEPARENT)["value"].cast("string")


def parse_sender_context(headers: ColumnOrName = "headers") -> Column:
    """Parse the sender's ``struct(trace_id, span_id)``, returning null if the header is missing or invalid."""
    traceparent = get_traceparent(headers)
    span_context = F.struct(
        F.substring(traceparent, 4, TRACE_ID_DIGITS).alias("trace_id"),
        F.substring(traceparent, 5 + TRACE_ID_DIGITS, SPAN_ID_DIGITS).alias("span_id"),
    )
    return F.when(is_full_match(traceparent, _VALID_TRACEPARENT), span_context)


def format_traceparent(trace_id: ColumnOrName, span_id: ColumnOrName) -> Column:
    """Format a ``traceparent`` header value with the sampled flag set."""
    return render_template("00-{}-{}-01", trace_id, span_id)


def stable_id(*parts: ColumnOrName, digits: int = TRACE_ID_DIGITS) -> Column:
    """Hash ``parts`` into a deterministic hex id, so task retries and batch replays do not split a trace."""
    hash_input = F.concat_ws(
        "\x1f", *(to_column(part).cast("string") for part in parts)
    )
    return F.substring(F.md5(hash_input), 1, digits)


def is_hex_id(text: ColumnOrName, digits: int) -> Column:
    """Check that ``text`` is exactly ``digits`` hex digits (case-insensitive) and not all zeros."""
    return is_full_match(text, f"(?!0{{{digits}}})[0-9a-fA-F]{{{digits}}}")


def normalize_trace_id(text: ColumnOrName) -> Column:
    """Trim, lowercase and zero-pad a user-supplied trace id. Return null unless it has 1 to 32 hex digits."""
    trimmed = F.trim(to_column(text))
    is_valid = is_full_match(trimmed, f"[0-9a-fA-F]{{1,{TRACE_ID_DIGITS}}}")
    return F.when(is_valid, F.lpad(F.lower(trimmed), TRACE_ID_DIGITS, "0"))
