import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spanloom.llm import queries
from spanloom.llm.sentence_pieces import Lattice, decode_pieces, encode_pieces
from spanloom.llm.tables import SENTENCE_PIECE_FILE, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sort_by_doc_id

UNIGRAMS = {
    "a": -2.1,
    "b": -2.3,
    "c": -3.7,
    "ab": -2.9,
    "bc": -2.2,
    "abc": -5.3,
    "ca": -6.1,
    "bb": -4.0,
}


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(SENTENCE_PIECE_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def enumerate_segmentations(word):
    if not word:
        return [[]]
    return [
        [piece, *rest]
        for piece in UNIGRAMS
        if word.startswith(piece)
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), min_size=1))
def test_unigram_encoding_selects_most_likely_segmentation(words):
    pieces = list(UNIGRAMS)
    scores = list(UNIGRAMS.values())
    lattice = Lattice(
        {piece: i for i, piece in enumerate(pieces)},
        scores,
        is_bpe=False,
        unknown_id=99,
        byte_ids=[],
    )
    for word, ids in zip(words, lattice.encode_words(pa.array(words)).to_pylist()):
        assert "".join(pieces[token_id] for token_id in ids) == word
        best_score = max(
            sum(map(UNIGRAMS.get, segmentation))
            for segmentation in enumerate_segmentations(word)
        )
        assert sum(scores[token_id] for token_id in ids) == pytest.approx(best_score)


def test_merges_consecutive_unknown_characters_without_byte_fallback():
    lattice = Lattice({"a": 0}, [-1.5], is_bpe=False, unknown_id=9, byte_ids=[])
    assert list(lattice.walk(["a??a", "a?a?"])) == [[0, 9, 0], [0, 9, 0, 9]]


def test_edge_case_texts_match_reference_token_ids_and_round_trip(
    spark, model_file, library
):
    repetitive_texts = [
        f"{' ' * count}a{'=' * count}{'the' * count}{' ' * count}"
        for count in range(1, 70)
    ]
    mixed_script_text = "".join(
        chr(code) for code in range(1, 0x3200, 3) if chr(code) != "▁"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        mixed_script_text,
        "<s> <unk> <0x41> </s>",
        "a▁b ▁",
    ]
    rows = sort_by_doc_id(
        decode_pieces(encode_pieces(documents(spark, texts), model_file), model_file)
    )
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_decodes_null_special_and_invalid_token_ids(spark, model_file, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 10**12],
        [*hello_ids, lead_byte_id],
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, ids array<bigint>"
    ).coalesce(1)
    decoded = [row.decoded for row in sort_by_doc_id(decode_pieces(df, model_file))]
    assert decoded == ["", "", "hello", "hello" + " ⁇ " * 3, "hello�"]


def test_corpus_token_ids_match_reference_tokenizer(spark, data_dir, corpus, library):
    rows = queries.sentence_piece_ids(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in rows} == {
        doc_id: library.encode(doc["text"]) for doc_id, doc in corpus.items()
    }
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)
