import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spanloom.llm import queries, words
from spanloom.llm.byte_bpe import make_text_encoder
from spanloom.llm.packing import (
    pack_pieces,
    plan_bins,
    build_sequences,
    tokenize_into_pieces,
)
from spanloom.llm.tables import BYTE_BPE_FILE, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1f",
    "'s",
    "'",
    "a",
    "é",
    "×",
    "7",
    "!",
    "語",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if best_fit := next(
            (length for length in large_lengths if length + bins[-1][0] <= capacity),
            None,
        ):
            large_lengths.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if not any(sum(items) + length <= capacity for items in bins):
            bins.append([])
        max(
            (items for items in bins if sum(items) + length <= capacity), key=sum
        ).append(length)
    return bins


def assert_contiguous(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return end_offsets


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_bin_plan_matches_sequential_packing(lengths):
    plan = plan_bins(Counter(lengths), 30)
    contents = (group.contents for group in plan for _ in range(group.count))
    bins = [
        [length for length, count in items for _ in range(count)] for items in contents
    ]
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert sorted(map(sum, bins)) == sorted(map(sum, pack_sequentially(lengths, 30)))


def test_bin_plan_size_is_bounded_for_large_corpus():
    histogram = {
        length: 10**9 + 7_919 * length**2 % 10**8 for length in range(1, 2_049)
    }
    assert sum(len(group.contents) for group in plan_bins(histogram, 2_048)) < 20_000


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer_file, library_ids, texts):
    encode = make_text_encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    assert encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


@pytest.mark.parametrize("memory", [0, 10**9])
def test_word_cache_does_not_change_token_ids(
    tokenizer_file, library_ids, monkeypatch, memory
):
    monkeypatch.setattr(words, "MAX_KNOWN_BYTES", memory)
    encode = make_text_encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    latin_text = " ".join(f"a{chr(code)}b {chr(code)}" for code in range(0x300))
    texts = pa.array([latin_text, prose(1), prose(2), "", prose(3)])
    for start in range(len(texts)):
        assert encode(texts[start:]).to_pylist() == list(
            map(library_ids, texts[start:].to_pylist())
        )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = Path(tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode(prose(1), add_special_tokens=False)
        .ids
    )
    assert make_text_encoder(tokenizer_json)(pa.array([prose(1)])).to_pylist() == [
        expected
    ]


def test_sequences_preserve_all_tokens_for_edge_case_and_duplicate_rows(
    spark, tokenizer_file, library_ids
):
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, *[prose(1, 3)] * 40]
    rows = [*enumerate(texts), (None, "no id"), (4, "a"), (4, "another text")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "'x' AS length", "'x' AS key"
    )
    pieces_df = tokenize_into_pieces(df.coalesce(3), tokenizer_file, capacity=16)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS rank", "'x' AS offset"), capacity=16
    )
    packed_rows = packed_df.collect()
    assert_contiguous(packed_rows, 16)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in build_sequences(packed_df).collect()
    }
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            *sequences[r.sequence_id][r.offset : r.offset + r.length],
        )
        for r in packed_rows
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        boundaries = [0, *range(len(ids) % 16 or 16, len(ids) + 1, 16)]
        expected += [
            (doc_id, i, start, *ids[start:end])
            for i, (start, end) in enumerate(pairwise(boundaries))
        ]
    assert Counter(actual) == Counter(expected)
    assert {row.rank for row in packed_rows} == {"mine"}


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 7, 1 + id % 20) AS length"
    )
    assert sorted(pack_pieces(pieces_df, 20).collect()) == sorted(
        pack_pieces(pieces_df.repartition(3), 20).collect()
    )


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    assert (
        build_sequences(
            pack_pieces(tokenize_into_pieces(documents(spark, []), tokenizer_file))
        ).collect()
        == []
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_packs_entire_corpus_with_little_unused_capacity(
    spark, data_dir, corpus, library_ids
):
    rows = queries.packed_pieces(spark, data_dir).collect()
    ids = {
        doc_id: np.array([*library_ids(document["text"]), 0], "<u4")
        for doc_id, document in corpus.items()
    }
    total_tokens = sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert len(assert_contiguous(rows, 2_048)) <= 1.01 * total_tokens / 2_048
