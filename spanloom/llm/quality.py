"""Line-level quality filtering using built-in Spark functions, with no shuffle.

Each line is checked against a set of rules. Failing lines are removed, and documents that lose too much are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.llm.columns import text_or_empty, unique_column_name, with_struct_fields

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
MENU_SEPARATORS = "|»›•·"

# Both lists are lowercase. Menu entries match a whole line; boilerplate phrases match anywhere in a line.
MENU_LINES = (
    "home",
    "menu",
    "search",
    "login",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "back to top",
    "read more",
    "skip to content",
    "contact us",
    "about us",
    "share",
    "print",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
    "click here",
    "powered by",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
# Longer lines are treated as prose, even if they contain a boilerplate phrase.
MAX_NOTICE_BYTES = 300
# Navigation and noise thresholds: more than one separator or symbol per this many bytes, and at least three in total.
BYTES_PER_SEPARATOR = 40
BYTES_PER_SYMBOL = 10

LineRule = Callable[[Column], Column]


def lacks_punctuation(line: Column) -> Column:
    """Check whether the line has no sentence-ending punctuation."""
    return ~line.rlike(r"""[.!?…:]["'”’»)\]]*(\s|$)|[。！？।؟]""")


def is_noisy(line: Column) -> Column:
    """Check whether the line has a high density of symbols or exclamation marks."""
    return _exceeds_char_density(line, SYMBOLS + "!", BYTES_PER_SYMBOL)


def is_navigation(line: Column) -> Column:
    """Check whether the line is a delimited list of short menu entries or a single known entry."""
    is_menu_entry = F.btrim(_normalize_notice_line(line), F.lit(" \t\r.:!…»›")).isin(
        *MENU_LINES
    )
    return (
        _exceeds_char_density(line, MENU_SEPARATORS, BYTES_PER_SEPARATOR)
        | is_menu_entry
    )


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is a short legal, cookie or advertising notice."""
    return _normalize_notice_line(line).rlike("|".join(BOILERPLATE_PHRASES))


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "noise": is_noisy,
    "punctuation": lacks_punctuation,
}


def clean_lines(
    documents: DataFrame,
    text: ColumnOrName = "text",
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Filter lines and compute quality metrics. Words are split on ASCII whitespace, lines on line feeds. Adds:

    - ``n_words``, ``word_chars`` and ``n_symbols``; ``n_dup_lines``, the number of non-blank lines that duplicate
      an earlier one; and ``n_repeat_words``, the number of words covered by repeated trigrams. All are computed on
      the original text.
    - ``base_failed``, true if there are fewer than ``min_words`` words or over ``max_repeat_percent`` are repeated.
    - ``clean_text``, the non-blank lines that pass all ``rules``; ``broken_rules``, the names of the rules that
      removed a line; and ``lost_share``, the fraction of characters in non-blank lines that was removed.
    - ``kept``, true unless ``base_failed`` is set or ``lost_share`` exceeds ``max_lost_share``.

    Null or empty text gives zero counts, an empty ``clean_text`` and a ``lost_share`` of 0.
    """
    text_col, words_col, lines_col, trigrams_col = (
        unique_column_name(documents, base_name)
        for base_name in ("text", "words", "lines", "windows")
    )
    tokenized_df = documents.withColumn(text_col, text_or_empty(text)).withColumns(
        {
            words_col: _words(F.col(text_col)),
            lines_col: _classify_lines(F.col(text_col), rules),
        }
    )
    trigrams_df = tokenized_df.withColumn(
        trigrams_col, _sorted_trigrams(F.col(words_col))
    )
    all_lines = F.col(lines_col)["line"]
    valid_lines = F.filter(lines_col, lambda line: line["rule"].isNull())["line"]
    metrics = alias_columns(
        n_words=F.size(words_col).cast("bigint"),
        word_chars=_total_length(F.col(words_col)),
        n_symbols=_count_occurrences(F.col(text_col), SYMBOLS).cast("bigint"),
        n_dup_lines=(F.size(lines_col) - F.size(F.array_distinct(all_lines))).cast(
            "bigint"
        ),
        n_repeat_words=_count_repeated_words(F.col(trigrams_col)).cast("bigint"),
        clean_text=F.array_join(valid_lines, "\n"),
        broken_rules=F.sort_array(
            F.array_distinct(F.array_compact(F.col(lines_col)["rule"]))
        ),
        lost_share=F.coalesce(
            1 - F.try_divide(_total_length(valid_lines), _total_length(all_lines)),
            F.lit(0.0),
        ),
    )
    metrics_df = with_struct_fields(trigrams_df, F.struct(*metrics)).drop(
        text_col, words_col, lines_col, trigrams_col, "base_failed", "kept"
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("lost_share") <= max_lost_share),
        }
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]"), "")


def _classify_lines(text: Column, rules: Mapping[str, LineRule]) -> Column:
    def classify_line(line: Column) -> Column:
        violations = (
            F.when(predicate(line), name) for name, predicate in rules.items()
        )
        return F.struct(
            *alias_columns(
                line=line, rule=F.coalesce(*violations, F.lit(None).cast("string"))
            )
        )

    return F.transform(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
        classify_line,
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted_words = (
        F.slice(words, start, num_trigrams).alias(name)
        for start, name in enumerate(("a", "b", "c"), start=1)
    )
    return F.sort_array(
        F.arrays_zip(
            *shifted_words,
            F.slice(F.sequence(F.lit(0), num_trigrams), 1, num_trigrams).alias("place"),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        prev_trigram, next_trigram = (
            F.get(trigrams, index + offset) for offset in (-1, 1)
        )
        return _is_same_trigram(trigram, prev_trigram) | _is_same_trigram(
            trigram, next_trigram
        )

    repeated_positions = F.transform(
        F.filter(trigrams, is_duplicate)["place"],
        lambda pos: F.array(pos, pos + 1, pos + 2),
    )
    return F.size(F.array_distinct(F.flatten(repeated_positions)))


def _is_same_trigram(left: Column, right: Column) -> Column:
    return F.when(
        left["c"] == right["c"], (left["b"] == right["b"]) & (left["a"] == right["a"])
    ).otherwise(False)


def _total_length(texts: Column) -> Column:
    return F.length(F.array_join(texts, "")).cast("bigint")


def _count_occurrences(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]"))


def _exceeds_char_density(
    line: Column, characters: str, bytes_per_occurrence: int
) -> Column:
    return _count_occurrences(line, characters) > F.greatest(
        F.lit(2), F.octet_length(line) / bytes_per_occurrence
    )


def _normalize_notice_line(line: Column) -> Column:
    return F.when(F.octet_length(line) <= MAX_NOTICE_BYTES, F.lower(line)).otherwise("")
