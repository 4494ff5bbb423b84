"""Many-to-one joins that handle skewed join keys on the many side."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spanloom.functions.columns import ColumnOrName
from spanloom.plans.scratch import materialize

BROADCAST_BYTES = 32 * 1024 * 1024

ROWS_PER_SALT = 50_000
SAMPLE_RATE = 0.001
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096

SALT_COLUMN = "_salt"

# Maximum Bloom filter size in 64-bit words. A filter of this size is still small enough to broadcast.
SIEVE_WORDS = 1 << 20

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class HotKeys:
    """Maps the hashes of a table's most frequent keys to the number of salt buckets each needs.

    Sampling only affects how rows are partitioned, never the query result.
    """

    salts: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[ColumnOrName]) -> HotKeys:
        """Detect hot keys by sampling. Any key outside the top ``MAX_HOT_KEYS`` has under 0.1% of the rows."""
        sampled = rows.sample(SAMPLE_RATE, seed=0).select(
            F.xxhash64(*keys).alias("key_hash")
        )
        return cls._heaviest(
            sampled.groupBy("key_hash").count(), ROWS_PER_SALT * SAMPLE_RATE
        )

    @classmethod
    def of_counts(
        cls, group_counts: DataFrame, keys: Sequence[str], rows_per_salt: int
    ) -> HotKeys:
        """Derive each key's number of salt buckets from its maximum ``count`` in ``group_counts``."""
        large_groups = group_counts.filter(F.col("count") > rows_per_salt).groupBy(
            F.xxhash64(*keys)
        )
        return cls._heaviest(
            large_groups.agg(F.max("count").alias("count")), rows_per_salt
        )

    @classmethod
    def none_within(cls, max_rows_per_key: int) -> HotKeys | None:
        """Return an empty ``HotKeys`` if ``max_rows_per_key`` fits in one task, or None if profiling is needed."""
        return cls({}) if max_rows_per_key <= ROWS_PER_SALT else None

    @classmethod
    def _heaviest(cls, key_counts: DataFrame, rows_per_salt: float) -> HotKeys:
        top_keys = (
            key_counts.filter(F.col("count") > rows_per_salt)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        return cls(
            {
                key_hash: min(MAX_SALTS, math.ceil(count / rows_per_salt))
                for key_hash, count in top_keys
            }
        )

    def __bool__(self) -> bool:
        return bool(self.salts)

    def contains(self, keys: Sequence[ColumnOrName]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return F.xxhash64(*keys).isin(list(self.salts))

    def spread(
        self, rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Add ``SALT_COLUMN`` to distribute hot-key rows. The salt is hashed from the data, so it is stable on retry."""
        return rows.withColumn(
            SALT_COLUMN, F.pmod(F.xxhash64(*spread_by), self._salt_count(keys))
        )

    def copy(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``SALT_COLUMN``, replicating each hot-key row once per salt value that ``spread`` can assign."""
        return rows.withColumn(
            SALT_COLUMN,
            F.explode(F.sequence(F.lit(0).cast("bigint"), self._salt_count(keys) - 1)),
        )

    def _salt_count(self, keys: Sequence[str]) -> Column:
        if not self.salts:
            return F.lit(1)
        pairs = (
            F.lit(number).cast("bigint")
            for number in chain.from_iterable(self.salts.items())
        )
        return F.when(
            self.contains(keys), F.create_map(*pairs)[F.xxhash64(*keys)]
        ).otherwise(1)


def salted_join(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys``, salting the hot keys of ``many`` to reduce skew.

    Only the hot-key rows of ``one`` are replicated. ``spread_by`` names columns that distinguish rows with the
    same key. Pass ``hot`` when a table that is cheaper to profile than ``many`` has the same skew.
    """
    hot = HotKeys.find(many, keys) if hot is None else hot
    if not hot:
        return many.join(one, list(keys), how)
    return (
        hot.spread(many, keys, spread_by)
        .join(hot.copy(one, keys), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def lookup_join(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    fits: bool | None = None,
) -> DataFrame:
    """Broadcast ``one`` if it is small enough, avoiding a shuffle of ``many``; otherwise use a salted join.

    The size check evaluates ``one``, so it should be materialized or cheap. Pass ``fits`` to reuse an earlier check.
    """
    if fits_broadcast(one) if fits is None else fits:
        return many.join(F.broadcast(one), list(keys), how)
    return salted_join(many, one, keys, how, spread_by)


def split_by_candidate_keys(
    rows: DataFrame, keys: Sequence[str], key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible key matches and definite non-matches, without shuffling them.

    ``key_hashes`` holds the ``xxhash64`` of each key to match in ``key_hash``. Only a bounded-size Bloom filter is
    broadcast, so any number of keys is supported, although more keys raise the false positive rate.
    """

    def word_index(key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(SIEVE_WORDS)).alias("_word")

    def bit_mask(key_hash: Column) -> Column:
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    build_hash = F.col("key_hash")
    probe_hash = F.xxhash64(*keys)
    bloom_filter = materialize(
        key_hashes.groupBy(word_index(build_hash)).agg(
            F.bit_or(bit_mask(build_hash)).alias("_bits")
        )
    )
    probed = rows.select("*", word_index(probe_hash)).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = (
        F.col("_bits").bitwiseAND(bit_mask(probe_hash)).eqNullSafe(bit_mask(probe_hash))
    )
    return probed.filter(is_candidate).drop("_word", "_bits"), probed.filter(
        ~is_candidate
    ).drop("_word", "_bits")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``rows`` is within ``BROADCAST_BYTES``."""
    return is_broadcast_size(rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0)


def is_broadcast_size(size_bytes: int) -> bool:
    """Return whether a table of this size is small enough to broadcast."""
    return size_bytes <= BROADCAST_BYTES


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    fields = rows.schema.fields
    lengths = [
        f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
        for field in fields
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    return F.expr(" + ".join([f"{8 * (len(fields) + 1)}L", *lengths]))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality.

    The planner adds no not-null filters for such a join, so two branches of one input can reuse the same shuffle.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
