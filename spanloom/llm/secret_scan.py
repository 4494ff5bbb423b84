"""Credential detection and masking.

Fixed patterns detect machine-generated keys. Passwords have no fixed format, so each value in a credential context is
scored by its estimated guess count. This separates real passwords from filler like ``xxxxxxxx``, and weak from strong.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spanloom.functions.columns import ColumnOrName
from spanloom.llm.columns import text_or_empty
from spanloom.llm.guesses import COMMON_WORDS, PasswordStrengthEstimator
from spanloom.llm.tasks import annotate_slices, to_arrow_struct

# Maps each kind to (regex whose capture group is the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "weak", "strong")

_PASSWORD = r"(?i:password|passwd|passphrase|passcode|passwort|kennwort|mot de passe|contrase[ñÑ]a)"
_SECRET_NAME = (
    rf"(?i:{_PASSWORD}|pwd|_pass|secret|token|(?:api|access|secret|private)[_-]?key)"
)
_QUOTED = r"""\\"([^"\\\n]+)\\"|"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`"""
_NON_WORD_VALUE = r"([A-Za-z]*[0-9@#$%&*_][^\s,;]*[^\s,;.])"
# Contexts where credentials appear: assignments, authorization headers, URLs, prose, command lines and markup.
CONTEXT_PATTERNS = (
    rf"""{_SECRET_NAME}(?:\\?["'])?[ \t]*(?::=|=>|[:=])[ \t]*(?:{_QUOTED}|([^\s"'`,;]+))""",
    r"\b(?:Bearer|Authorization: Basic) ([A-Za-z0-9+/_.=~-]{16,})",
    r"://[^\s/:@]+:([^\s/@]+)@",
    rf"{_PASSWORD} (?i:is|was):? {_NON_WORD_VALUE}",
    rf"--{_SECRET_NAME} +{_NON_WORD_VALUE}",
    rf"{_PASSWORD}>([^\s<>]+)</",
)
# A template field or function call up to its closing bracket. An unquoted value may end earlier, at a space or quote.
_PLACEHOLDER_PREFIX = r"""(?:[$%#]?[{<\[(]|[\w.]+[(\[])[\w .,:=/|'"${<\[(-]*"""
# Variable references and dummy values that are not real secrets.
PLACEHOLDER = rf"{_PLACEHOLDER_PREFIX}[}}>\])].*|\$[A-Za-z_]+|(?i:none|null|true|false|required|optional|string|redacted)"

_RESULT_SCHEMA = """
    secrets array<struct<kind: string, start: int, end: int, guess_bits: double, patterns: string, match_start: int>>,
    masked_text string
"""


class Secret(NamedTuple):
    """A secret's span in code points, end exclusive. Context matches set ``guess_bits`` and ``patterns``.

    Fixed-pattern matches set ``match_start``, the offset of the full match (for an assignment, of its name).
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None = None
    patterns: str | None = None
    match_start: int | None = None


def find_secrets(
    documents: DataFrame,
    text: ColumnOrName = "text",
    words: Iterable[str] = COMMON_WORDS,
    min_bits: float = 16.0,
    strong_bits: float = 50.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``secrets``: every ``Secret`` in the text, sorted by start offset and then in ``SECRET_KINDS`` order.

    Spans from the same ``SECRET_PATTERNS`` entry never overlap. A ``CONTEXT_PATTERNS`` value of six or more
    characters is ``strong`` if it scores at least ``strong_bits`` and ``weak`` otherwise. Placeholders are skipped,
    as are simple repeats scoring below ``min_bits``. Null or empty text has no secrets.

    Also adds ``masked_text``, with one ``mask`` per group of overlapping secrets, or null if there are no secrets.
    """
    estimator = PasswordStrengthEstimator(words)
    result_type = to_arrow_struct(_RESULT_SCHEMA)
    prefilter_pattern = "|".join(
        [*(pattern for pattern, _ in SECRET_PATTERNS.values()), *CONTEXT_PATTERNS]
    )

    def scan_text(doc_text: str) -> tuple[list[Secret], str | None]:
        secrets = [
            *_find_by_pattern(doc_text),
            *_find_by_context(doc_text, estimator, min_bits, strong_bits),
        ]
        secrets.sort(
            key=lambda secret: (
                secret.start,
                SECRET_KINDS.index(secret.kind),
                secret.end,
            )
        )
        return secrets, _mask_secrets(doc_text, secrets, mask) if secrets else None

    def scan_slices(slices: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for texts in slices:
            # Prefilter with a single Arrow regex pass, since nearly all texts match no pattern.
            match_flags = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
            yield pa.array(
                [
                    scan_text(value.as_py()) if has_match else ([], None)
                    for value, has_match in zip(texts, match_flags)
                ],
                result_type,
            )

    return annotate_slices(documents, text_or_empty(text), _RESULT_SCHEMA, scan_slices)


def _mask_secrets(text: str, secrets: Iterable[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], mask]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])


def _find_by_pattern(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield Secret(kind, *match.span(1), match_start=match.start())


def _find_by_context(
    text: str, estimator: PasswordStrengthEstimator, min_bits: float, strong_bits: float
) -> Iterator[Secret]:
    spans = {
        match.span(match.lastindex)
        for pattern in CONTEXT_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
    }
    for start, end in spans:
        value = text[start:end]
        is_unquoted = text[start - 1] not in "\"'`"
        if (
            len(value) < 6
            or re.fullmatch(PLACEHOLDER, value)
            or (is_unquoted and re.fullmatch(_PLACEHOLDER_PREFIX, value))
        ):
            continue
        segments = estimator.cheapest(value)
        bits = sum(segment.bits for segment in segments)
        patterns = "+".join(segment.pattern for segment in segments)
        if bits >= min_bits or patterns != "repeat":
            yield Secret(
                "strong" if bits >= strong_bits else "weak", start, end, bits, patterns
            )
