"""Language-agnostic text quality features based on character classes, word shapes and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.batches import flatten_bytes, run_starts
from tallyloom.llm.words import hash_ngrams, hash_strings, split_words

_BYTE_KINDS = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}

# Sort keys store a truncated hash in this many low bits and the text index in the remaining high bits.
_HASH_BITS = np.uint64(40)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all statistics over each full text. Values are always finite, and are 0 for empty text."""
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(sizes)) * 256, sizes) + data
    counts = np.bincount(bin_indices, minlength=len(sizes) * 256).reshape(-1, 256)
    frequencies = _safe_ratio(counts, sizes[:, None])
    return {
        "bytes": sizes,
        "byte_entropy": -(
            frequencies * np.log2(np.where(frequencies > 0, frequencies, 1))
        ).sum(axis=1),
        **{
            name: _safe_ratio(counts[:, list(byte_values)].sum(axis=1), sizes)
            for name, byte_values in _BYTE_KINDS.items()
        },
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    sizes = words.sizes

    def mean(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return _safe_ratio(
            np.bincount(
                text_indices, np.asarray(vocab_values, float)[words.codes], len(sizes)
            ),
            sizes,
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(float)
    mean_length = mean(lengths)
    statistics = {
        "words": sizes,
        "mean_word_length": mean_length,
        "word_length_variance": mean(lengths**2) - mean_length**2,
        "short_word_share": mean(lengths <= 3),
        "long_word_share": mean(lengths > 20),
        "plain_word_share": mean(pc.utf8_is_alpha(words.vocabulary)),
        "letterless_word_share": mean(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\p{L}"))
        ),
    }
    return (
        statistics
        | _repetition_statistics("word", hashes, sizes)
        | _repetition_statistics("trigram", *hash_ngrams(hashes, sizes, 3))
    )


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    is_nonempty = pc.not_equal(lines, "")
    lines = lines.filter(is_nonempty)
    text_indices = pc.list_parent_indices(lines_by_text).filter(is_nonempty).to_numpy()
    sizes = np.bincount(text_indices, minlength=len(texts))
    data, offsets = flatten_bytes(lines)
    has_end_punctuation = np.isin(data[offsets[1:] - 1], list(b'.!?"'))
    return {
        "lines": sizes,
        "mean_line_length": _safe_ratio(
            np.bincount(text_indices, np.diff(offsets), len(sizes)), sizes
        ),
        "finished_line_share": _safe_ratio(
            np.bincount(text_indices, has_end_punctuation, len(sizes)), sizes
        ),
        **_repetition_statistics("line", hash_strings(lines), sizes),
    }


def _repetition_statistics(
    item: str, hashes: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's fraction of duplicate items and the relative frequency of its most common item."""
    text_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    keys = np.sort(
        (text_indices << _HASH_BITS) | (hashes >> (np.uint64(64) - _HASH_BITS))
    )
    starts = run_starts(keys)
    run_text_indices = (keys[starts] >> _HASH_BITS).astype(np.int64)
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, run_text_indices, np.diff(starts, append=len(keys)))
    repeats = sizes - np.bincount(run_text_indices, minlength=len(sizes))
    return {
        f"repeated_{item}_share": _safe_ratio(repeats, sizes),
        f"top_{item}_share": _safe_ratio(max_counts, sizes),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
