"""Word tokenization and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyloom.llm.batches import sizes_to_offsets, expand_ranges


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch's words in order, encoded as ``codes`` into ``vocabulary``. ``sizes`` holds the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Lowercase A-Z and split on ASCII whitespace (U+0009 to U+000D, and U+0020)."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedBatch(
        encoded.dictionary,
        codes[is_nonempty],
        np.diff(sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram and the n-gram count per text.

    A text with fewer than ``n`` words yields a single n-gram of all its words. A text with no words yields none.
    """
    padded_sizes = np.where(word_counts > 0, np.maximum(word_counts, n), 0)
    offsets = sizes_to_offsets(padded_sizes)
    padded_hashes = np.zeros(offsets[-1] + n, np.uint64)
    padded_hashes[expand_ranges(offsets[:-1], word_counts)] = word_hashes
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(n):
        ngram_hashes = mix64(
            ngram_hashes + padded_hashes[position : position + len(ngram_hashes)]
        )
    ngram_counts = np.maximum(padded_sizes - n + 1, 0)
    return ngram_hashes[expand_ranges(offsets[:-1], ngram_counts)], ngram_counts
