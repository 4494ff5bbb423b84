"""SentencePiece encoding and decoding. Encoding uses a Viterbi search that reuses work across common prefixes.

Each task sorts the distinct words in its texts, including their leading space markers. Sorted order is a depth-first
trie traversal: forward scores for the prefix shared with the previous word are reused, and only the suffix is scored.

In a unigram model, each piece adds its log probability. A BPE model has merge ranks instead, but its output is the
only segmentation in which every adjacent pair, re-encoded in isolation, yields the same two pieces (Berglund and van
der Merwe, "Formalizing BPE Tokenization"). Scoring all other pairs as ``-inf`` makes the same search exact for BPE.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spanloom.functions.columns import ColumnOrName, to_column
from spanloom.llm.columns import text_or_empty
from spanloom.llm.tasks import annotate_slices
from spanloom.llm.words import WordEncoder

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
MAX_CACHE_SIZE = 300_000

# Sentinel id for the start of a word and for out-of-vocabulary characters.
_NO_PIECE = -1


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    text: ColumnOrName = "text",
    decode_back: bool = False,
) -> DataFrame:
    """Add ``ids``, the piece ids of the full text. If ``decode_back`` is set, also decode them into ``decoded``.

    Null or empty text has no ids. Out-of-vocabulary characters use byte fallback, or the unknown piece if the model
    has no byte pieces. Encoding round-trips, except that the model's normalisation applies and literal space markers
    decode as spaces. The model file is read only on the driver.
    """
    model_broadcast = _broadcast_model(documents, model_file)

    def encode_slices(slices: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        model = _load_model(model_broadcast.value)
        encoder = WordEncoder(_word_starts, model.lattice.encode_words)
        for texts in slices:
            ids = encoder.encode(
                pa.array(
                    [model.processor.normalize(value.as_py()) for value in texts],
                    pa.string(),
                )
            )
            results = (
                {"ids": ids, "decoded": model.decode(ids)}
                if decode_back
                else {"ids": ids}
            )
            yield pa.record_batch(results).to_struct_array()

    result_schema = (
        "ids array<int>, decoded string" if decode_back else "ids array<int>"
    )
    return annotate_slices(documents, text_or_empty(text), result_schema, encode_slices)


def decode_pieces(
    df: DataFrame, model_file: str, ids: ColumnOrName = "ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from each array of piece ids.

    Null arrays are treated as empty, control pieces are skipped, null or out-of-range ids map to the unknown piece,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = _broadcast_model(df, model_file)

    def decode_slices(slices: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for id_lists in slices:
            yield pa.record_batch(
                {"decoded": _load_model(model_broadcast.value).decode(id_lists)}
            ).to_struct_array()

    return annotate_slices(
        df,
        F.coalesce(to_column(ids), F.array()).cast("array<bigint>"),
        "decoded string",
        decode_slices,
    )


class Lattice:
    """Viterbi search for the best segmentation of words into ``pieces``, a mapping from piece text to id.

    ``scores`` holds log probabilities indexed by id, or merge priorities if ``is_bpe`` is set. Out-of-vocabulary
    characters fall back to ``byte_ids`` if available; otherwise each run of them becomes a single ``unknown_id``.
    """

    def __init__(
        self,
        pieces: dict[str, int],
        scores: Sequence[float],
        is_bpe: bool,
        unknown_id: int,
        byte_ids: Sequence[int],
    ):
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError("the model has pieces that span words")
        self._pieces = pieces
        self._scores = scores
        self._is_bpe = is_bpe
        self._unknown_id = unknown_id
        self._byte_ids = byte_ids
        self._texts = {piece_id: piece for piece, piece_id in pieces.items()}
        self._prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        self._unknown_score = min(scores[piece_id] for piece_id in self._texts) - 10
        self._advance = lru_cache(MAX_CACHE_SIZE)(self._pieces_ending)
        self._gain = lru_cache(MAX_CACHE_SIZE)(self._step_score)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of each word, in input order."""
        sort_indices = pc.sort_indices(words).to_numpy()
        ids, offsets = array("i"), array("i", [0])
        for path in self.walk(words.take(sort_indices).to_pylist()):
            ids.extend(path)
            offsets.append(len(ids))
        inverse_indices = np.empty_like(sort_indices)
        inverse_indices[sort_indices] = np.arange(len(sort_indices))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids)).take(
            inverse_indices
        )

    def walk(self, sorted_words: Sequence[str]) -> Iterator[list[int]]:
        """Yield the Viterbi path for each word. ``stack[n]`` is the trie node for the first ``n`` characters."""
        advance = self._advance
        transition_score = self._gain
        stop_at_first_match = self._is_bpe
        stack, prev_word = [(0.0, _NO_PIECE, 0, "")], ""
        for word in sorted_words:
            prefix_length = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            active_suffix = stack[-1][3]
            for character in word[prefix_length:]:
                active_suffix, candidates = advance(active_suffix, character)
                best_node = (-inf, _NO_PIECE, 1, active_suffix)
                for piece_id, length in candidates:
                    prev_node = stack[-length]
                    score = prev_node[0] + transition_score(prev_node[1], piece_id)
                    if score > best_node[0]:
                        best_node = (score, piece_id, length, active_suffix)
                        if stop_at_first_match:
                            break
                stack.append(best_node)
            yield self._trace_back(stack, word)
            prev_word = word

    def _trace_back(self, stack: list[tuple], word: str) -> list[int]:
        path, end = [], len(word)
        while end:
            _, piece_id, length, _ = stack[end]
            end -= length
            if piece_id != _NO_PIECE:
                path.append(piece_id)
            elif self._byte_ids:
                path.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            elif path[-1:] != [self._unknown_id]:
                path.append(self._unknown_id)
        path.reverse()
        return path

    def _pieces_ending(
        self, active_suffix: str, character: str
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix that is a piece prefix, and (id, length) of each piece ending at ``character``."""
        text = active_suffix + character
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            (self._pieces[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._pieces
        ]
        if character not in self._pieces:
            candidates.append((_NO_PIECE, 1))
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _step_score(self, prev_id: int, current_id: int) -> float:
        if not self._is_bpe:
            return (
                self._unknown_score
                if current_id == _NO_PIECE
                else self._scores[current_id]
            )
        pair = [
            self._texts[piece_id]
            for piece_id in (prev_id, current_id)
            if piece_id != _NO_PIECE
        ]
        return 0.0 if self._merged("".join(pair)) == pair else -inf

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        pieces = self._pieces
        scores = self._scores
        while True:
            bigrams = map(str.__add__, symbols, symbols[1:])
            merges = [
                (-scores[pieces[bigram]], index, bigram)
                for index, bigram in enumerate(bigrams)
                if bigram in pieces
            ]
            if not merges:
                return symbols
            _, index, bigram = min(merges)
            symbols[index : index + 2] = [bigram]


@dataclass(frozen=True)
class _Model:
    processor: SentencePieceProcessor
    lattice: Lattice
    surfaces: pa.Array

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.processor.unk_id()
        )
        offsets = id_lists.offsets.to_numpy()
        joined_bytes = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets - offsets[0], self.surfaces.take(valid_ids)
            ),
            b"",
        )
        dummy_prefix = (
            b" " if self.processor.normalize("a").startswith(SPACE_MARK) else b""
        )
        return pa.array(
            [
                value.as_py().removeprefix(dummy_prefix).decode(errors="replace")
                for value in joined_bytes
            ],
            pa.string(),
        )


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> _Model:
    processor = SentencePieceProcessor(model_proto=content)
    pieces, byte_ids, surfaces = {}, [], []
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            byte_ids.append(piece_id)
            surfaces.append(bytes([int(piece[1:-1], 16)]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(
                UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
            )
        else:
            pieces[piece] = piece_id
            surfaces.append(piece.replace(SPACE_MARK, " ").encode())
    scores = [processor.get_score(piece_id) for piece_id in range(len(processor))]
    # Detect BPE models by their scores, which are merge ranks and therefore all integers.
    lattice = Lattice(
        pieces, scores, all(map(float.is_integer, scores)), processor.unk_id(), byte_ids
    )
    return _Model(processor, lattice, pa.array(surfaces, pa.binary()))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first byte in each run of space markers."""
    first, second, third = SPACE_MARK.encode()
    is_marker = np.zeros(len(data), bool)
    is_marker[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_marker[3:] &= ~is_marker[:-3]
    return is_marker
