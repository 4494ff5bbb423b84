"""SimHash near-duplicate detection using the covering LSH scheme from Pagh, "Locality-sensitive Hashing without
False Negatives".

Each hash table buckets fingerprints by the bits selected by one mask. Any set of up to ``radius`` bits is excluded by
at least one mask, so every pair within that Hamming distance shares a bucket. The result is exact.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spanloom.functions.columns import ColumnOrName, to_column
from spanloom.llm.tasks import annotate_texts, map_batches, iter_slices
from spanloom.plans.components import connected_components
from spanloom.plans.joins import lookup_join
from spanloom.plans.scratch import materialize

BITS = 64
SEED = 42

# Above this size, pairwise comparison of a bucket costs more than rehashing it into additional tables.
MAX_BUCKET = 4_096
# A radius of r requires 2 ** (r + 1) - 1 hash tables.
MAX_RADIUS = 5
# Expected sample size when estimating the size of a bucket with ``MAX_BUCKET`` members.
_NUM_PIVOTS = 64
_HASH_BATCH_SIZE = (1 << 16) - 1
_BUCKET_EXPR = "xxhash64(mask, fingerprint & mask)"


def with_fingerprints(
    documents: DataFrame, text: ColumnOrName = "text", shingle_words: int = 4
) -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit SimHash: the strict bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count once per occurrence.
    Text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    return annotate_texts(
        documents,
        text,
        "fingerprint bigint",
        lambda doc_text: (_compute_fingerprint(doc_text, shingle_words),),
    )


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row, including duplicates: ``key``, ``fingerprint``, ``root`` (the component's lowest
    fingerprint) and ``component_id`` (its lowest key, null only if all of its keys are null).
    """
    texts_df = documents.select(F.col(key).alias("key"), to_column(text).alias("text"))
    fingerprints_df = materialize(
        with_fingerprints(texts_df, "text", shingle_words).drop("text")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )

    components_df = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), radius)
    )
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates_df = joined_df.filter("component IS NOT NULL OR copies > 1")
    members_df = materialize(
        duplicates_df.select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
        )
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    clusters_df = materialize(
        lookup_join(
            members_df.drop("first"),
            component_ids_df,
            ["root"],
            "inner",
            spread_by=["fingerprint"],
        )
    )

    return lookup_join(
        fingerprints_df, clusters_df, ["fingerprint"], "left", spread_by=["key"]
    ).select(
        F.col("key").alias(key),
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("component_id", "key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicates`` cluster, keeping the full row with the lowest key.

    Null keys sort last. Ties are broken by keeping the row whose JSON representation sorts first.
    """
    rows_df = documents.select(
        F.col(key).alias("key"),
        to_column(text).alias("text"),
        F.struct("*").alias("row"),
    )
    # Wrap the key in a struct to make joins null-safe.
    join_key = F.struct("key").alias("tag")
    clusters_df = near_duplicates(rows_df, "key", "text", shingle_words, radius)
    flagged_df = materialize(
        clusters_df.select(
            join_key,
            "fingerprint",
            "root",
            F.expr("key <=> component_id").alias("is_first"),
        )
    )
    key_flags_df = flagged_df.groupBy("tag").agg(
        (F.count("*") > 1).alias("is_repeated"), F.every("is_first").alias("is_first")
    )
    excluded_keys_df = materialize(key_flags_df.filter("is_repeated OR NOT is_first"))

    salted_df = rows_df.select(
        join_key, "text", "row", F.xxhash64("text").alias("salt")
    )
    retained_df = lookup_join(
        salted_df,
        excluded_keys_df.select("tag"),
        ["tag"],
        "left_anti",
        spread_by=["salt"],
    ).select("row")
    duplicate_keys_df = excluded_keys_df.filter("is_repeated").select("tag")
    if duplicate_keys_df.isEmpty():
        return retained_df.select("row.*")

    # A duplicate key does not identify which row represents a cluster, so disambiguate those rows by fingerprint.
    fingerprinted_df = with_fingerprints(
        lookup_join(salted_df, duplicate_keys_df, ["tag"], "left_semi", ["salt"]),
        "text",
        shingle_words,
    )
    candidates_df = lookup_join(
        fingerprinted_df,
        flagged_df.filter("is_first").distinct(),
        ["tag", "fingerprint"],
        "inner",
        ["salt"],
    )
    representatives_df = candidates_df.groupBy("root").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return retained_df.unionByName(representatives_df.select("row")).select("row.*")


def covering_masks(positions: Sequence[int], radius: int) -> list[int]:
    """Build signed masks over the bit ``positions`` such that any ``radius`` of them are all excluded by some mask.

    Each position is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` selects those whose dot product
    with ``v`` is odd. Since ``radius`` vectors cannot span the space, some ``v`` is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    # Assign unit vectors first so that no mask is empty when there are more than ``radius`` positions.
    ordered_vectors = sorted(
        vectors,
        key=lambda vector: (vector.bit_count() > 1, vector.bit_count() % 2 == 0),
    )
    masks = (
        sum(
            1 << bit
            for index, bit in enumerate(positions)
            if (ordered_vectors[index % len(ordered_vectors)] & v).bit_count() % 2
        )
        for v in vectors
    )
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def find_spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges ``a``, ``b`` over distinct fingerprints with the same connectivity as all pairs within ``radius``.

    Members of an oversized bucket agree on its masked bits, so they are rehashed on the remaining free bits.
    Each round roughly halves the free bits, and ``n`` free bits limit a bucket to ``2 ** n`` members.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    pending_df = fingerprints.withColumn("mask", F.lit(0).cast("bigint"))
    masks = [0]
    edge_dfs = []
    while masks:
        hashed_df = _hash_into_tables(pending_df, masks, radius)
        oversized_df = materialize(find_oversized_buckets(pending_df, masks, radius))
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            join_oversized = partial(
                lookup_join,
                hashed_df,
                oversized_df,
                ["mask", "bucket"],
                spread_by=["fingerprint"],
            )
            pending_df = materialize(
                join_oversized("left_semi").drop("bucket").distinct()
            )
            hashed_df = join_oversized("left_anti")
        # Members of a bucket rarely share a partition, so map-side aggregation would only add overhead.
        # Recompute the bucket hash after the shuffle: unlike the low-cardinality masks, it does not compress.
        repartitioned_df = hashed_df.drop("bucket").repartition(F.expr(_BUCKET_EXPR))
        buckets_df = repartitioned_df.groupBy(F.expr(_BUCKET_EXPR)).agg(
            F.collect_list("fingerprint").alias("members")
        )
        candidates_df = buckets_df.filter(F.size("members") > 1).select("members")
        edge_dfs.append(
            map_batches(
                candidates_df, "a bigint, b bigint", partial(_find_bucket_edges, radius)
            )
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def find_oversized_buckets(
    pending_df: DataFrame, masks: Sequence[int], radius: int
) -> DataFrame:
    """Return the ``mask`` and ``bucket`` of each bucket whose estimated size exceeds ``MAX_BUCKET``.

    Sizes are estimated from a hash-based sample to avoid shuffling every table twice. This affects only the search
    strategy, never the result. A bucket three times the limit is missed with probability below 1e-25.
    """
    stride = max(1, MAX_BUCKET // _NUM_PIVOTS)
    sample_df = _hash_into_tables(
        pending_df.filter(F.xxhash64("fingerprint") % stride == 0), masks, radius
    )
    sizes_df = sample_df.groupBy("mask", "bucket").agg(
        (stride * F.count_distinct("fingerprint")).alias("size")
    )
    return sizes_df.filter(F.col("size") > MAX_BUCKET).drop("size")


def _hash_into_tables(
    pending_df: DataFrame, masks: Sequence[int], radius: int
) -> DataFrame:
    """Explode each fingerprint into one row per hash table covering the bits outside its current ``mask``."""

    def refine_mask(mask: int) -> list[int]:
        free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        return sorted(
            {mask | extra_bits for extra_bits in covering_masks(free_bits, radius)}
        )

    mask_lookup = F.from_json(
        F.lit(json.dumps({mask: refine_mask(mask) for mask in masks})),
        "map<string, array<bigint>>",
    )
    exploded_df = pending_df.select(
        F.explode(mask_lookup[F.col("mask").cast("string")]).alias("mask"),
        "fingerprint",
    )
    return exploded_df.withColumn("bucket", F.expr(_BUCKET_EXPR))


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare bucket members pairwise and emit an edge from each non-root fingerprint to its component's root."""
    for buckets in iter_slices(batch["members"] for batch in batches):
        members = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        unique_fingerprints, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(unique_fingerprints))
        bits = members.view(np.uint64)
        left = np.arange(len(members))
        remaining_in_bucket = np.repeat(sizes.cumsum(), sizes) - left - 1
        for offset in range(1, sizes.max()):
            left = left[remaining_in_bucket[left] >= offset]
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "a": unique_fingerprints[non_roots],
                "b": unique_fingerprints[roots[non_roots]],
            }
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
