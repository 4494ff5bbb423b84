"""Fast tokenization from a ``tokenizers`` file, producing the same token ids as that library."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from spanloom.llm.words import WordEncoder, get_text_buffer_and_offsets

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space followed by a short Latin-script word, which splits identically across regex engines and Unicode versions.
# Excludes "<", so a match cannot contain a special token.
PLAIN_WORD = r"^ [!-;=-~\x{C0}-\x{24F}][\n -;=-~\x{A1}-\x{24F}]{0,200}$"

# Lookup table of the bytes that never start a whitespace character in UTF-8.
_IS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)


def make_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts to token ids using this tokenizer JSON, without adding special tokens.

    Plain byte-level BPE never merges across the space before a word, so each distinct word is encoded once. Words
    matching ``PLAIN_WORD`` use the faster ``tiktoken`` with the same merges. Other tokenizers encode the full text.
    """
    tokenizer, fast_encoder = _load_tokenizer(definition)

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def encode_words(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.concat_arrays(
            [
                fast_encoder.encode(words.filter(is_plain)),
                encode_texts(words.filter(~is_plain)),
            ]
        )
        return encoded.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    return (
        WordEncoder(_word_starts, encode_words).encode if fast_encoder else encode_texts
    )


class _PlainWordEncoder:
    """Encodes a batch of plain words as one string, then splits the token ids per word using byte offsets."""

    def __init__(self, vocabulary: dict[str, int]):
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=256)
        )
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        self._encoding = tiktoken.Encoding(
            "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = get_text_buffer_and_offsets(words)
        token_ids = self._encoding.encode_to_numpy(data.tobytes().decode()).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self._sizes[token_ids].cumsum(), offsets, "right"),
            token_ids,
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, _PlainWordEncoder | None]:
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, (
        _PlainWordEncoder(config["model"]["vocab"])
        if _is_plain_byte_bpe(config)
        else None
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type")) != (
        "BPE",
        "ByteLevel",
    ) or not pre_tokenizer.get("use_regex", True):
        return False
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
    ):
        return False
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            or "<" not in token["content"]
        ):
            return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _word_starts(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) & np.roll(_IS_VISIBLE[data], -1)
