import io
import random
import re
from contextlib import redirect_stdout
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spanloom.llm import queries, simhash
from spanloom.llm.simhash import (
    covering_masks,
    find_oversized_buckets,
    drop_near_duplicates,
    near_duplicates,
    find_spanning_edges,
    with_fingerprints,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sort_by_doc_id, prose


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "positions, radius",
    [(range(64), 4), (range(64), 2), (range(1, 64, 2), 4), (range(9), 0)],
)
def test_masks_cover_all_bit_differences_within_radius(positions, radius):
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(positions, radius)],
        np.uint64,
    )
    is_covered = np.zeros(len(differences), bool)
    for mask in covering_masks(positions, radius):
        assert hamming_distance(mask, 0) >= len(positions) // 2
        is_covered |= differences & np.uint64(mask % 2**64) == 0
    assert is_covered.all()


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "A b C d", "a b c d e", prose(1, 70_000)]
    actual = [
        row.fingerprint % 2**64
        for row in sort_by_doc_id(with_fingerprints(documents(spark, texts)))
    ]
    assert actual == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("max_bucket", [4_096, 128, 24])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(1)

    def flip_bits(value, n_bits, positions=range(63)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    values = [rng.getrandbits(64) - 2**63 for _ in range(100)]
    values += [flip_bits(value, 4 + i % 2) for i, value in enumerate(values)]
    values += [
        flip_bits(values[0], rng.randint(1, 7), range(0, 63, 3)) for _ in range(500)
    ] + [0, -(2**63)]
    for _ in range(40):
        values.append(flip_bits(values[-1], 4))
    values = set(values)

    edges = find_spanning_edges(
        spark.createDataFrame([(value,) for value in values], "fingerprint bigint"), 4
    ).collect()
    pairs = [pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 4]
    assert find_connected_components(values, edges) == find_connected_components(
        values, pairs
    )
    assert len(edges) < len(pairs) / 2


def test_detects_oversized_buckets_and_ignores_small_buckets(spark):
    masks = covering_masks(range(64), 4)
    indices = np.arange(4 * simhash.MAX_BUCKET)
    free_bits = [bit for bit in range(63) if not masks[0] >> bit & 1]
    values = sum((indices >> shift & 1) << bit for shift, bit in enumerate(free_bits))
    max_bucket_sizes = {
        mask: np.unique(values & mask, return_counts=True)[1].max() for mask in masks
    }

    pending_df = spark.createDataFrame(
        [(value, 0) for value in values.tolist()], "fingerprint bigint, mask bigint"
    )
    flagged_masks = {
        row.mask for row in find_oversized_buckets(pending_df, [0], 4).collect()
    }
    assert masks[0] in flagged_masks
    assert all(
        max_bucket_sizes[mask] > simhash.MAX_BUCKET / 3 for mask in flagged_masks
    )


def test_spanning_edges_plan_has_single_shuffle(spark):
    edges_df = find_spanning_edges(
        spark.range(100).selectExpr("xxhash64(id) AS fingerprint"), 4
    )
    with redirect_stdout(io.StringIO()) as plan:
        edges_df.explain()
    assert plan.getvalue().count("Exchange") == 1


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_keys(spark):
    long_text = prose(1, 3_000)
    text_a = prose(2)
    text_b = prose(3)
    text_c = prose(4)
    rows = [
        (9, long_text),
        (3, long_text.upper()),
        (5, long_text + " more"),
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (4, long_text),
        (None, text_a),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (8, " "), (6, prose(5))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    collision_df = df.selectExpr(
        "*", "'mine' AS fingerprint", "1 AS key", "2 AS row", "3 AS root"
    )
    deduplicated_df = drop_near_duplicates(collision_df)
    expected = [
        (3, long_text.upper()),
        (4, text_a),
        (4, text_b),
        (None, text_c),
        (7, None),
        (6, prose(5)),
    ]
    assert deduplicated_df.columns == collision_df.columns
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        [(*r, "mine", 1, 2, 3) for r in expected], key=repr
    )


def test_deduplicates_skewed_group_without_broadcast_joins(spark, as_if_large):
    texts = [prose(0 if i % 3 == 0 else i) for i in range(90)]
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert [row.doc_id for row in sort_by_doc_id(deduplicated_df)] == [
        i for i in range(90) if i % 3 or i == 0
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_corpus_groups_match_brute_force(spark, data_dir, corpus):
    fingerprints = {
        doc_id: plain_fingerprint(document["text"])
        for doc_id, document in corpus.items()
    }
    groups = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*map(fingerprints.get, pair)) <= 4
        ),
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(corpus)
    ]
    assert (
        sorted(map(tuple, queries.near_duplicate_groups(spark, data_dir).collect()))
        == expected
    )
