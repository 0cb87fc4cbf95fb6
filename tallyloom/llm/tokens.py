"""Encode text to token ids using a Hugging Face ``tokenizers`` file."""

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyloom.llm.batches import sizes_to_offsets, flatten_bytes, split_bytes

# Each task clears its cache of words and token ids once it exceeds this many bytes.
_CACHE_BYTES = 24 << 20

_SPACE, _LINE_FEED = b" \n"

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points from U+0100.
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = np.arange(0x100, 0x144)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, caching the result per word.

    Word-level caching is valid only for plain byte-level tokenizers; for others, each full text is treated as one
    "word". The tokenizer file is read at construction, so it does not need to be distributed to executors.
    """

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level(config)
        self._in_added_tokens = [
            byte
            for token in config["added_tokens"]
            for byte in token["content"].encode()[1:]
        ]
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts in one flat array, and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            self._token_boundaries(data, offsets)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(word_offsets, offsets)] // 4

    def _token_boundaries(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the offsets where the byte-level pre-tokenizer splits regardless of context.

        For a run of letters, these are at its end, before a preceding space, and on both sides of a preceding newline.
        """
        is_letter = _is_letter(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        word_ends = 1 + np.flatnonzero(
            is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        )
        is_boundary[word_ends[~np.isin(data[word_ends], self._in_added_tokens)]] = True
        is_noninitial_letter = np.append(is_letter, False)
        is_noninitial_letter[text_offsets] = False
        starts_line = (data == _LINE_FEED) & is_noninitial_letter[1:]
        is_boundary[:-1] |= starts_line | ((data == _SPACE) & is_noninitial_letter[1:])
        is_boundary[1:] |= starts_line
        return is_boundary

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_anew(uncached_words)])
        return self._ids.take(cache_indices)

    def _encode_anew(self, words: pa.Array) -> pa.Array:
        """Encode words without using the cache.

        The pre-tokenizer never splits letters with an optional leading space, so those go directly to the model.
        """
        data, offsets = flatten_bytes(words)
        is_word_byte = _is_letter(data)
        is_word_byte[offsets[:-1]] |= data[offsets[:-1]] == _SPACE
        fast_path_mask = (
            np.logical_and.reduceat(is_word_byte, offsets[:-1]) & self._by_word
        )
        raw_bytes = data.tobytes()
        byte_level_text = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        ids = [
            (
                [token.id for token in tokenize(byte_level_text[start:stop])]
                if use_fast_path
                else encode([raw_bytes[start:stop].decode()], add_special_tokens=False)[
                    0
                ].ids
            )
            for start, stop, use_fast_path in zip(
                offsets.tolist(), offsets[1:].tolist(), fast_path_mask.tolist()
            )
        ]
        return split_bytes(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            sizes_to_offsets(list(map(len, ids))),
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}

    def affects_word_splitting(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            is_context_sensitive
            or token["content"].isalpha()
            or any(map(str.isspace, token["content"]))
        )

    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(affects_word_splitting, config["added_tokens"]))
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that encode A-Z, a-z, or letters in U+00C0-U+023F and U+0400-U+047F."""
    lowercased = data | 0x20
    first_byte = data[:-1]
    second_byte = data[1:]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_math_symbol = (first_byte == 0xC3) & (
        (second_byte == 0x97) | (second_byte == 0xB7)
    )
    is_lead_byte = (
        ((first_byte >= 0xC3) & (first_byte <= 0xC8) & ~is_math_symbol)
        | (first_byte == 0xD0)
        | (first_byte == 0xD1)
    )
    is_letter[:-1] |= is_lead_byte
    is_letter[1:] |= is_lead_byte
    return is_letter
