"""Bin packing of tokenized documents into training sequences, splitting only documents that exceed the capacity.

Pieces of equal length are interchangeable, so packing is planned on a length histogram whose size is bounded by the
capacity. Each piece is then assigned a slot by its rank among pieces of the same length. The result is equivalent to
a single pass over the whole corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName
from spanloom.llm.byte_bpe import make_text_encoder
from spanloom.llm.columns import text_or_empty
from spanloom.llm.draws import with_rank
from spanloom.llm.tasks import map_batches, iter_slices
from spanloom.plans.scratch import materialize

ID_BYTES = 4
# Keeps the broadcast packing plan under two million rows.
MAX_CAPACITY = 1 << 17


class BinGroup(NamedTuple):
    """``count`` bins with identical ``contents``, as (length, piece count) pairs, and ``gap`` unused tokens each."""

    gap: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, pieces_per_bin: int, num_bins: int) -> BinGroup:
        """Return a group of ``num_bins`` of these bins, each with ``pieces_per_bin`` more pieces of ``length``."""
        return BinGroup(
            self.gap - length * pieces_per_bin,
            num_bins,
            (*self.contents, (length, pieces_per_bin)),
        )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2_048,
    eos_id: int = 0,
    key: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``key``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32). Only a
    document's first piece can be shorter than ``capacity``. Null or empty text yields one piece containing ``eos_id``.
    Each row is a separate document, even with a null or duplicate key. Only the driver reads ``tokenizer_file``.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(tokenizer_broadcast.value)
        for batch in batches:
            row_offset = 0
            for texts in iter_slices([batch["text"]]):
                yield _cut(
                    batch["key"].slice(row_offset, len(texts)),
                    encode(texts),
                    capacity,
                    eos_id,
                )
                row_offset += len(texts)

    texts_df = documents.select(
        F.col(key).alias("key"), text_or_empty(text).alias("text")
    )
    schema = f"key {texts_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts_df, schema, tokenize).withColumnRenamed("key", key)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2_048,
    key_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are ordered by a hash of ``key_cols``,
    which mixes the documents and makes the result independent of input partitioning and row order.
    """
    if capacity > MAX_CAPACITY:
        raise ValueError(f"a sequence can hold {MAX_CAPACITY} tokens at most")
    spark = pieces.sparkSession
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    hashed_df = materialized_df.select(
        F.struct("*").alias("row"), "length", F.xxhash64(*key_cols).alias("draw")
    )
    ranked_df = with_rank(hashed_df, "length")

    schema = "size bigint, first_rank bigint, end_rank bigint, first_id bigint, first_offset bigint, each bigint"
    slots_df = spark.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity)), schema
    )
    join_condition = F.expr("length = size AND rank >= first_rank AND rank < end_rank")
    return ranked_df.join(F.broadcast(slots_df), join_condition).selectExpr(
        "row.*",
        "first_id + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * size AS offset",
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and the ``offsets`` where attention must reset."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        F.col("parts.ids"), F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return grouped_df.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pair pieces longer than a third of the capacity, then place the rest using best-fit decreasing.

    ``histogram`` maps each length to its piece count. Each distinct length adds at most two bin groups.
    """
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    groups = sorted(_pair_large_pieces(large_counts, capacity))
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        _place_best_fit(groups, length, histogram[length], capacity)
    return groups


def _pair_large_pieces(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[BinGroup]:
    """Greedily pair the longest piece with the longest other piece that fits, which yields a maximum matching."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        longest = lengths[-1]
        num_candidates = len(lengths) - (remaining[longest] == 1)
        num_fitting = bisect_right(lengths, capacity - longest, hi=num_candidates)
        piece_lengths = (
            [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
        )
        num_bins = min(
            remaining[length] // piece_lengths.count(length) for length in piece_lengths
        )
        yield BinGroup(
            capacity - sum(piece_lengths),
            num_bins,
            tuple((length, 1) for length in piece_lengths),
        )
        for length in piece_lengths:
            remaining[length] -= num_bins
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def _place_best_fit(
    groups: list[BinGroup], length: int, num_pieces: int, capacity: int
) -> None:
    """Add equal-length pieces to ``groups``, keeping it sorted by gap. A bin stays the best fit until no more fit."""
    while num_pieces:
        best_fit_index = bisect_left(groups, length, key=lambda group: group.gap)
        group = (
            groups.pop(best_fit_index)
            if best_fit_index < len(groups)
            else BinGroup(capacity, num_pieces)
        )
        pieces_per_bin = min(num_pieces, group.gap // length)
        num_bins = min(group.count, num_pieces // pieces_per_bin)
        insort(groups, group.adding(length, pieces_per_bin, num_bins))
        if group.contents and num_bins < group.count:
            insort(groups, group._replace(count=group.count - num_bins))
        num_pieces -= num_bins * pieces_per_bin


def _build_slot_table(plan: Sequence[BinGroup]) -> pa.Table:
    """Build a lookup table from length and rank range to first sequence ID, start offset and pieces per sequence."""
    slots, next_rank, first_id = [], {}, 0
    for group in plan:
        offset = 0
        for length, pieces_per_bin in group.contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + pieces_per_bin * group.count
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    first_id,
                    offset,
                    pieces_per_bin,
                )
            )
            offset += pieces_per_bin * length
        first_id += group.count
    columns = np.array(slots, np.int64).reshape(-1, 6).T
    return pa.table(
        list(columns),
        ["size", "first_rank", "end_rank", "first_id", "first_offset", "each"],
    )


def _cut(
    keys: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), eos_id
    ).astype("<u4")
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    byte_offsets = (ID_BYTES * np.append(0, np.cumsum(lengths))).astype(np.int32)
    binary_ids = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        keys.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        binary_ids,
    ]
    return pa.record_batch(columns, ["key", "piece", "start", "length", "ids"])
