"""Word-level text encoding with a cache, so each task tokenizes a distinct word roughly once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

MAX_KNOWN_BYTES = 12 * 1024 * 1024


class WordEncoder:
    """Encodes one task's slices of text, caching each word's token ids up to ``MAX_KNOWN_BYTES`` in total.

    ``word_starts`` flags the UTF-8 bytes before which a text can be split without changing its token ids. It may
    inspect neighbouring characters. ``encode_words`` returns the token ids for each word in an array of distinct words.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
    ):
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if self._words.nbytes + self._ids.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        words, first_word_indices = self._cut(texts.cast(pa.string()))
        num_cached = len(self._words)
        dict_encoded = (
            pa.chunked_array([self._words, words]).dictionary_encode().combine_chunks()
        )
        self._words = dict_encoded.dictionary
        if len(self._words) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(self._words[num_cached:])]
            )
        ids_per_word = self._ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices), ids_per_word.values
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into words without copying their bytes. Return the words and each text's first word index."""
        data, offsets = get_text_buffer_and_offsets(texts)
        is_boundary = np.append(self._word_starts(data), True)
        # A boundary on a text's last byte may be caused by lookahead into the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, offsets)


def get_text_buffer_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and each text's start offset followed by the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
