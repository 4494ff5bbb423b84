"""Hashed character n-gram features shared by both text classifiers."""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.llm.tasks import map_batches

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length ``shortest`` (at least 2) to ``longest`` into ``2 ** bits`` buckets.

    A word is a lowercased sequence of letters and combining marks, padded with a boundary character on each side.
    N-grams never span multiple words.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return 1 << self.bits

    def of(self, text: str) -> np.ndarray:
        """Return the bucket index of every n-gram in the text, including duplicates."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        is_word_char = _word_character_mask().take(code_points)
        code_points = code_points * is_word_char
        hashes = (code_points ^ _HASH_MULTIPLIER) * _HASH_MULTIPLIER
        ngram_hashes = []
        for size in range(2, self.longest + 1):
            hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size == 2:
                valid_mask = is_word_char[:-1] | is_word_char[1:]
            else:
                valid_mask = valid_mask[:-1] & is_word_char[size - 2 : -1]
            if size >= self.shortest:
                ngram_hashes.append(hashes.compress(valid_mask))
        return np.concatenate(ngram_hashes) >> np.uint32(32 - self.bits)

    def document_frequencies(
        self, examples: DataFrame, max_term_freq: int = 1
    ) -> DataFrame:
        """Count the ``documents`` per ``label`` in which each ``bucket`` has a term frequency of at least ``times``.

        ``times`` ranges from 1 to ``max_term_freq``. ``examples`` must have a ``text`` column and a low-cardinality
        integer ``label``. Counts are pre-aggregated and emitted once per task.
        """

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_freqs = defaultdict(lambda: np.zeros(self.buckets, np.int32))
            for batch in batches:
                for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                    buckets, counts = np.unique(
                        self.of(text.as_py()), return_counts=True
                    )
                    for min_count in range(1, max_term_freq + 1):
                        doc_freqs[label, min_count][buckets[counts >= min_count]] += 1
            for key, freqs in doc_freqs.items():
                nonzero_buckets = np.flatnonzero(freqs)
                columns = [
                    *(np.full(len(nonzero_buckets), part) for part in key),
                    nonzero_buckets,
                    freqs[nonzero_buckets],
                ]
                yield pa.record_batch(
                    columns, ["label", "times", "bucket", "documents"]
                )

        schema = "label bigint, times bigint, bucket bigint, documents int"
        partial_counts_df = map_batches(
            examples.select("label", "text"), schema, count_partition
        )
        return partial_counts_df.groupBy("label", "times", "bucket").agg(
            F.sum("documents").alias("documents")
        )


@cache
def _word_character_mask() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)
