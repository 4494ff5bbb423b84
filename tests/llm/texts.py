"""Synthetic text data for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "12345 !?",
    "Two  spaces  and wide 　 ones \n\n\n end  ",
    "İstanbul ǅ STRASSE straße é ﬁ \x00 \x1c \x85",
    "日本語のテキスト、空白なし。😀👩‍👩‍👧 текст",
    "it's <|endoftext|> they'll 's",
    "x" * 5_000,
    "one two three " * 40,
]

VOCABULARIES = {
    "en": "the quick brown fox jumps over a lazy dog while children watch from their window and think of nothing",
    "de": "der schnelle braune fuchs springt über einen faulen hund während kinder aus ihrem fenster schauen und",
    "fi": "nopea ruskea kettu hyppää laiskan koiran yli kun lapset katsovat ikkunastaan eivätkä ajattele mitään",
    "ru": "быстрая бурая лиса прыгает через ленивую собаку пока дети смотрят из своего окна и думают",
}


def prose(seed: int, words: int = 80, language: str = "en") -> str:
    """Generate a sentence of random words from the given language's vocabulary."""
    return (
        " ".join(random.Random(seed).choices(VOCABULARIES[language].split(), k=words))
        + "."
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def sort_by_doc_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
