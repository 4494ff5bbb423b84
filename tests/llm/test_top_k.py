import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from spanloom.llm import queries
from spanloom.llm.pivots import Pivots, multi_pivot_bounds
from spanloom.llm.top_k import PivotTable, quantize, top_inner_products
from spanloom.sources.dataset import table_path
from spanloom.sql import load_sql
from tests.compare import assert_same_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(candidates, query_rows, k):
    def filter_valid_rows(rows):
        return [
            (key, vector)
            for key, vector in rows
            if key is not None and vector is not None and None not in vector
        ]

    scores_by_query = {}
    for query_id, query in filter_valid_rows(query_rows):
        for key, vector in filter_valid_rows(candidates):
            score = max(
                -(2**63), min(2**63 - 1, sum(x * y for x, y in zip(query, vector)))
            )
            if key != query_id:
                scores = scores_by_query.setdefault(query_id, {})
                scores[key] = max(score, scores.get(key, score))
    return sorted(
        (query_id, rank, key, scores[key])
        for query_id, scores in scores_by_query.items()
        for rank, key in enumerate(
            sorted(scores, key=lambda key: (-scores[key], key))[:k], start=1
        )
    )


def search(spark, candidates, query_rows, **options):
    dfs = (
        spark.createDataFrame(rows, SCHEMA).coalesce(2)
        for rows in (candidates, query_rows)
    )
    collision_dfs = (
        df.selectExpr("*", "'x' AS score", "'x' AS id", "'x' AS cell") for df in dfs
    )
    return sorted(map(tuple, top_inner_products(*collision_dfs, **options).collect()))


def clusters(count):
    rng = np.random.default_rng(1)
    return rng.integers(-500, 500, (8, 4))[rng.integers(0, 8, count)] + rng.integers(
        -20, 20, (count, 4)
    )


def test_matches_brute_force_for_skewed_clusters_across_blocks(spark):
    vectors = clusters(600)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows, rows[::7], pivots=6, block_rows=25) == brute_force_top_k(
        rows, rows[::7], 5
    )


def test_matches_brute_force_for_edge_case_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [2, 1, 9]),
        (2, [-5]),
        (3, []),
        (4, [0, 0]),
        (5, None),
        (6, [1, None]),
    ]
    rows += [
        (None, [9, 9]),
        (-7, [2**40, -(2**40)]),
        (8, [2**62, 3]),
        (9, [2**28 + 1, 1]),
        (10, [2**28, 2]),
    ]
    assert search(spark, rows, rows, k=20) == brute_force_top_k(rows, rows, 20)


@pytest.mark.parametrize("vector", [[], [0, 0], [3, -4]])
def test_breaks_ties_by_lowest_key(spark, vector):
    rows = [(key, vector) for key in range(8)]
    assert search(spark, rows, rows[:2]) == brute_force_top_k(rows, rows[:2], 5)


@pytest.mark.parametrize(
    "candidates, asked", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, candidates, asked):
    assert search(spark, candidates, asked) == []


def evenly_spread(count):
    return np.random.default_rng(2).normal(0, 32, (count, 64)).astype(np.int64)


@pytest.mark.parametrize("made, count", [(clusters, 16), (evenly_spread, 48)])
def test_bounds_prune_most_candidates(made, count):
    vectors = made(5_000)
    pivots = Pivots(vectors[:count].astype(float))
    ids = np.arange(len(vectors))
    metrics = {
        "distances": list(pivots.distances(vectors)),
        "squared_length": (vectors**2.0).sum(axis=1),
    }
    rows = pa.table(
        {
            "id": ids,
            "vector": list(vectors),
            **metrics,
            "floor": np.full(len(ids), -(2**63)),
        }
    )
    pivot_table = PivotTable(rows, pivots, vectors.shape[1])
    top_scores = [hits[2].tolist() for hits in pivot_table.search(rows[:50], k=5)]
    assert top_scores == [
        sorted(vectors[ids != query_id] @ vectors[query_id], reverse=True)[:5]
        for query_id in range(50)
    ]
    assert pivot_table.scored < 0.2 * 50 * len(vectors)


@pytest.mark.parametrize("seed", range(40))
def test_multi_pivot_upper_bounds_hold_across_magnitudes(seed):
    rng = np.random.default_rng(seed)
    scales = 2 ** rng.integers(0, 1 + seed, (60, 1))
    vectors = rng.integers(-9, 10, (60, 1 + seed % 7)) * scales + rng.choice(
        [0, 10**6, 2**50]
    )
    pivots = Pivots(vectors[: 1 + seed % 9].astype(float))
    positions = pivots.positions(pivots.distances(vectors), (vectors**2.0).sum(axis=1))
    exact_products = vectors.astype(object) @ vectors.astype(object).T
    assert (
        multi_pivot_bounds(positions, positions).astype(object) >= exact_products
    ).all()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.999], [], [1.0, None], [math.nan], [-math.inf], None]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1, 255],
        [],
    ] + [None] * 4


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "embeddings")).create_view("embeddings")
        expected = conn.sql(load_sql(queries.nearest_vectors)).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)
