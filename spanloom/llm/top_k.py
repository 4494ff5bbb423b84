"""Exact top-k inner product search using a pivot distance table (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between two vectors is at least the difference of their distances to any
pivot. Since ``2 q·x = |q|² + |x|² - d(q, x)²``, the largest such difference gives an upper bound on the score.
Candidates are scored in descending order of their bounds until the bound falls below the k-th best score. The
single-pivot bound is loose in high dimensions, so a multi-pivot bound is also computed and the tighter one is used.

The single-pivot bound can also prune whole cells (groups of candidates that share a nearest pivot). Each query
searches its own cell first, then only the cells that could still improve its results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName
from spanloom.llm.pivots import Pivots, multi_pivot_bounds, single_pivot_bounds
from spanloom.llm.tasks import annotate_slices, map_batches
from spanloom.plans.ordered import top_n_per_key
from spanloom.plans.scratch import materialize

PIVOT_SAMPLE_SIZE = 2_000

_QUERY_BATCH_SIZE = 64
_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"


@dataclass(frozen=True)
class _CellStats:
    """Statistics per non-empty cell: pivot index, row count, min and max distance to each pivot, max squared norm."""

    numbers: np.ndarray
    sizes: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray
    squared_lengths: np.ndarray


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or any component is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "vector",
    pivots: int = 48,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` candidates per query, excluding its own key, as ``query_id``, ``rank``, ``key``, ``score``.

    Both inputs need an integer ``key`` and an integer array ``vector``. Ties are broken by the lower key. Rows with
    a null key, vector or component are dropped. Rows are deduplicated, and a key with several vectors gets the
    score of its best pair. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. Each task
    holds about ``block_rows`` candidates and as many queries, regardless of cell size. The number of pivots
    affects only performance, never the result.
    """
    candidates, queries = (
        _filter_valid_vectors(df, key, vector) for df in (candidates, queries)
    )
    selected_pivots = _select_pivots(candidates, pivots)
    indexed_candidates, indexed_queries = (
        materialize(_with_pivot_distances(df.distinct(), selected_pivots))
        for df in (candidates, queries)
    )
    cell_stats = _compute_cell_stats(indexed_candidates, len(selected_pivots))
    search = partial(
        _search_cells, indexed_candidates, selected_pivots, cell_stats, k, block_rows
    )

    initial_queries = indexed_queries.withColumn("floor", F.lit(_LONG.min))
    initial_hits = materialize(_best(search(initial_queries), k))
    min_scores = initial_hits.filter(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").alias("floor")
    )
    bounded_queries = indexed_queries.join(min_scores, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(_LONG.min))
    )
    other_cell_hits = search(_route_to_candidate_cells(bounded_queries, cell_stats))
    return _best(initial_hits.drop("rank").unionByName(other_cell_hits), k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = rows.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast("array<bigint>").alias("vector"),
    )
    return vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _select_pivots(candidates: DataFrame, num_pivots: int) -> Pivots:
    """Select pivots from a sample of up to ``PIVOT_SAMPLE_SIZE`` vectors."""
    is_sampled = F.xxhash64("id") % (candidates.count() // PIVOT_SAMPLE_SIZE + 1) == 0
    return Pivots.far_apart(
        _to_padded_matrix(
            candidates.filter(is_sampled).limit(PIVOT_SAMPLE_SIZE).toArrow()["vector"]
        ),
        num_pivots,
    )


def _with_pivot_distances(rows: DataFrame, pivots: Pivots) -> DataFrame:
    def compute_distances(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for batch in batches:
            vectors = _to_padded_matrix(batch).astype(float)
            distances = pivots.distances(vectors)
            columns = [
                pa.array(list(distances)),
                distances.argmin(axis=1),
                (vectors**2).sum(axis=1),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["distances", "cell", "squared_length"]
            )

    schema = "distances array<float>, cell bigint, squared_length double"
    return annotate_slices(rows, F.col("vector"), schema, compute_distances)


def _compute_cell_stats(table: DataFrame, pivots: int) -> _CellStats:
    distance_ranges = (
        F.array(*(agg_func(F.col("distances")[pivot]) for pivot in range(pivots)))
        for agg_func in (F.min, F.max)
    )
    rows = (
        table.groupBy("cell")
        .agg(F.count("*"), *distance_ranges, F.max("squared_length"))
        .collect()
    )
    return _CellStats(*(np.array([row[i] for row in rows]) for i in range(5)))


def _route_to_candidate_cells(queries: DataFrame, cells: _CellStats) -> DataFrame:
    """Replicate each query to every other cell whose upper bound is at least the query's minimum score, ``floor``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _to_padded_matrix(batch["distances"])
            query_cells, min_scores, squared_norms = (
                batch[name].to_numpy() for name in ("cell", "floor", "squared_length")
            )
            for cell, min_distances, max_distances, max_squared_norm in zip(
                cells.numbers, cells.nearest, cells.furthest, cells.squared_lengths
            ):
                distance_bounds = np.maximum(
                    distances - max_distances, min_distances - distances
                ).max(axis=1)
                score_bounds = single_pivot_bounds(
                    squared_norms + max_squared_norm,
                    distance_bounds,
                    distances.max(axis=1) + max_distances.max(),
                )
                routed = batch.filter(
                    (score_bounds >= min_scores) & (query_cells != cell)
                )
                yield routed.set_column(
                    routed.schema.get_field_index("cell"),
                    "cell",
                    pa.array(np.full(len(routed), cell)),
                )

    return map_batches(queries, queries.schema.simpleString(), route_batches)


def _search_cells(
    table: DataFrame,
    pivots: Pivots,
    cells: _CellStats,
    k: int,
    block_rows: int,
    queries: DataFrame,
) -> DataFrame:
    """Cogroup and search every pair of candidate block and query block within each cell."""

    def get_block_count(cell_sizes: dict[int, int]) -> Column:
        block_counts = [
            -(-int(cell_sizes.get(cell, 0)) // block_rows)
            for cell in range(max(cell_sizes, default=0) + 1)
        ]
        return F.nullifzero(F.get(F.lit(block_counts), F.col("cell").cast("int")))

    def salt_and_replicate(
        rows: DataFrame,
        num_blocks: Column,
        num_replicas: Column,
        column_names: tuple[str, str],
    ) -> DataFrame:
        block_id = F.pmod(F.xxhash64("id", "vector"), num_blocks).cast("int")
        return rows.select(
            "*",
            block_id.alias(column_names[0]),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(column_names[1]),
        )

    def search_block(candidate_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(candidate_block, query_block, pivots, k)

    num_candidate_blocks = get_block_count(dict(zip(cells.numbers, cells.sizes)))
    num_query_blocks = get_block_count(dict(queries.groupBy("cell").count().collect()))
    grouped_candidates = salt_and_replicate(
        table, num_candidate_blocks, num_query_blocks, ("across", "down")
    ).groupBy("cell", "across", "down")
    grouped_queries = salt_and_replicate(
        queries, num_query_blocks, num_candidate_blocks, ("down", "across")
    ).groupBy("cell", "across", "down")
    return grouped_candidates.cogroup(grouped_queries).applyInArrow(
        search_block, _HITS_SCHEMA
    )


def _search_block(
    candidate_block: pa.Table, query_block: pa.Table, pivots: Pivots, k: int
) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(candidate_block) and len(query_block):
        hits += PivotTable(
            candidate_block,
            pivots,
            max(_width(candidate_block["vector"]), _width(query_block["vector"])),
        ).search(query_block, k)
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "id", "score"])


class PivotTable:
    """Pivot distance index over one block of candidates. ``scored`` counts the inner products computed."""

    def __init__(self, rows: pa.Table, pivots: Pivots, width: int):
        self._pivots = pivots
        self._width = width
        self.scored = 0
        self._ids = rows["id"].to_numpy()
        self._squared_lengths = rows["squared_length"].to_numpy()
        self._vectors = _to_padded_matrix(rows["vector"], width)
        self._distances = _to_padded_matrix(rows["distances"])
        self._as_floats = self._vectors.astype(np.float32)
        self._positions = pivots.positions(self._distances, self._squared_lengths)
        self._furthest, self._longest = (
            self._distances.max(),
            self._squared_lengths.max(),
        )

    def search(self, queries: pa.Table, k: int) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` candidates scoring at least its ``floor``, as rows of query id, id and score."""
        vectors = _to_padded_matrix(queries["vector"], self._width)
        distances = _to_padded_matrix(queries["distances"])
        query_ids, min_scores, squared_norms = (
            queries[name].to_numpy() for name in ("id", "floor", "squared_length")
        )
        positions = self._pivots.positions(distances, squared_norms)
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_bounds = multi_pivot_bounds(
                positions[batch_start : batch_start + _QUERY_BATCH_SIZE],
                self._positions,
            )
            for i, multi_bounds in enumerate(batch_bounds, batch_start):
                candidate_rows = np.flatnonzero(multi_bounds >= min_scores[i])
                candidate_rows = candidate_rows[
                    self._ids[candidate_rows] != query_ids[i]
                ]
                if len(candidate_rows):
                    score_bounds = np.minimum(
                        multi_bounds[candidate_rows],
                        self._single_bounds(
                            candidate_rows, distances[i], squared_norms[i]
                        ),
                    )
                    ids, scores = self._best(
                        candidate_rows,
                        score_bounds,
                        vectors[i],
                        squared_norms[i],
                        min_scores[i],
                        k,
                    )
                    yield np.array([np.full(len(ids), query_ids[i]), ids, scores])

    def _single_bounds(
        self, rows: np.ndarray, distances: np.ndarray, squared_norm: float
    ) -> np.ndarray:
        distance_bounds = np.abs(self._distances.take(rows, axis=0) - distances).max(
            axis=1
        )
        return single_pivot_bounds(
            squared_norm + self._squared_lengths[rows],
            distance_bounds,
            distances.max() + self._furthest,
        )

    def _best(
        self,
        rows: np.ndarray,
        score_bounds: np.ndarray,
        vector: np.ndarray,
        squared_norm: float,
        min_score: int,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score rows in descending order of upper bound, stopping once no bound reaches the k-th best score."""
        order = np.argsort(-score_bounds)
        ids, scores = np.zeros((2, 0), np.int64)
        start, batch_size = 0, 32 * k
        while start < len(order) and score_bounds[order[start]] >= min_score:
            batch = rows[order[start : start + batch_size]]
            batch_scores = self._products(batch, vector, squared_norm)
            if (meets_min_score := batch_scores >= min_score).any():
                ids, scores = _select_top_k(
                    np.append(ids, self._ids[batch[meets_min_score]]),
                    np.append(scores, batch_scores[meets_min_score]),
                    k,
                )
                min_score = scores[-1] if len(scores) == k else min_score
            start = start + batch_size
            batch_size = 4 * batch_size
        return ids, scores

    def _products(
        self, rows: np.ndarray, vector: np.ndarray, squared_norm: float
    ) -> np.ndarray:
        """Compute exact inner products using the cheapest dtype that can hold every partial sum."""
        self.scored += len(rows)
        max_product = math.sqrt(squared_norm * self._longest)
        if max_product < 2**24:
            return (
                self._as_floats.take(rows, axis=0) @ vector.astype(np.float32)
            ).astype(np.int64)
        if max_product < 2**62:
            return self._vectors.take(rows, axis=0) @ vector
        return (
            (self._vectors[rows].astype(object) @ vector.astype(object))
            .clip(_LONG.min, _LONG.max)
            .astype(np.int64)
        )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, ~scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _best(hits: DataFrame, k: int) -> DataFrame:
    pair_scores = hits.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return top_n_per_key(pair_scores, ["query_id"], [F.desc("score"), "id"], k, "rank")


def _width(lists: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert a list array to a matrix with one zero-padded row per list."""
    values = pc.list_flatten(lists).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, _width(lists))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
