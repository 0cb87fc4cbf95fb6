"""Text fingerprints based on polynomial prefix hashes.

All prefix hashes of a text are computed in a single pass. The hash of any span can then be derived in constant
time, so spans can be compared without rescanning them and the longest match can be found by binary search.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform, zeroifnull

from tallyloom.llm.batches import add_columns, sizes_to_offsets, whole_text

# Three primes below 2**31, each with a primitive root as its base, for 93 bits in total. The bases are fixed so
# that persisted fingerprints stay comparable, which means the hashes do not resist deliberate collision attacks.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (911_382_331, 972_663_749, 1_000_000_010)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column with the hex-encoded length and hashes of each text.

    Identical texts have identical fingerprints. Null text is treated as an empty string.
    """
    return compare_texts(docs, [])


def compare_texts(docs: DataFrame, other_columns: Sequence[str]) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare the text with each of ``other_columns``.

    For each column X, adds ``X_fingerprint``; ``X_prefix`` and ``X_suffix``, the lengths in code points of the common
    prefix and the non-overlapping common suffix; and ``X_likeness``, the fraction of the longer text they cover.
    Nulls are treated as empty strings, and two empty texts have an ``X_likeness`` of 1.
    """
    powers = _PowerCache()

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> Sequence:
        hashes = PrefixHashes(texts, powers)
        columns = [hashes.fingerprints()]
        for other in (PrefixHashes(column, powers) for column in other_texts):
            prefix_len = hashes.common_extension(0, other, 0)
            suffix_len = np.minimum(
                hashes.common_suffix(other),
                np.minimum(hashes.sizes, other.sizes) - prefix_len,
            )
            max_len = np.maximum(hashes.sizes, other.sizes)
            similarity = np.where(
                max_len > 0, (prefix_len + suffix_len) / np.maximum(max_len, 1), 1.0
            )
            columns += other.fingerprints(), prefix_len, suffix_len, similarity
        return columns

    output_types = {
        "fingerprint": "string",
        "prefix": "bigint",
        "suffix": "bigint",
        "likeness": "double",
    }
    fields = [
        f"`{column}_{name}` {dtype}"
        for column in other_columns
        for name, dtype in output_types.items()
    ]
    return add_columns(
        docs,
        compare_batch,
        ", ".join(["fingerprint string", *fields]),
        *map(whole_text, ["text", *other_columns]),
    )


def fingerprint_spans(docs: DataFrame, spans_column: str = "spans") -> DataFrame:
    """Add ``span_fingerprints``, with one fingerprint per (``start``, ``end``) struct in ``spans_column``.

    A fingerprint depends only on the span's content, not its position, and matches that of a whole text with the
    same content. Offsets are zero-based code point positions, clipped to the text, with ``end`` exclusive. A null
    offset is treated as 0 and a null array as empty.
    """
    powers = _PowerCache()

    def fingerprint_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> Sequence:
        hashes = PrefixHashes(texts, powers)
        span_counts = starts.value_lengths().fill_null(0).to_numpy()
        row_idx = np.repeat(np.arange(len(texts)), span_counts)
        clipped_starts = np.clip(starts.flatten().to_numpy(), 0, hashes.sizes[row_idx])
        lengths = (
            np.clip(ends.flatten().to_numpy(), clipped_starts, hashes.sizes[row_idx])
            - clipped_starts
        )
        values = pa.array(
            _format_fingerprints(
                lengths, hashes.of_spans(clipped_starts, lengths, row_idx)
            ),
            pa.string(),
        )
        return [pa.ListArray.from_arrays(sizes_to_offsets(span_counts), values)]

    starts = transform(spans_column, lambda span: _to_offset(span["start"]))
    ends = transform(spans_column, lambda span: _to_offset(span["end"]))
    return add_columns(
        docs,
        fingerprint_batch,
        "span_fingerprints array<string>",
        whole_text(),
        starts,
        ends,
    )


def common_extensions(
    pairs: DataFrame, left: str, left_start: str, right: str, right_start: str
) -> DataFrame:
    """Add ``extension``, the length in code points of the longest match between two texts from the given offsets.

    The string arguments are column names. Offsets are zero-based and clipped to their text. A null offset is
    treated as 0 and null text as an empty string.
    """
    powers = _PowerCache()

    def match_batch(
        texts: pa.Array, starts: pa.Array, other_texts: pa.Array, other_starts: pa.Array
    ) -> Sequence:
        hashes = PrefixHashes(texts, powers)
        other = PrefixHashes(other_texts, powers)
        start = np.clip(starts.to_numpy(), 0, hashes.sizes)
        other_start = np.clip(other_starts.to_numpy(), 0, other.sizes)
        return [hashes.common_extension(start, other, other_start)]

    inputs = (
        whole_text(left),
        _to_offset(col(left_start)),
        whole_text(right),
        _to_offset(col(right_start)),
    )
    return add_columns(pairs, match_batch, "extension bigint", *inputs)


class _PowerCache:
    """Cached powers of each base and its modular inverse, grown on demand for longer batches."""

    def __init__(self) -> None:
        self.forward = self.inverse = np.ones((len(MODULI), 1), np.uint32)

    def cover(self, max_exponent: int) -> None:
        while self.forward.shape[1] <= max_exponent:
            self.forward, self.inverse = self._doubled(self.forward, 1), self._doubled(
                self.inverse, -1
            )

    @staticmethod
    def _doubled(table: np.ndarray, sign: int) -> np.ndarray:
        old_size = table.shape[1]
        doubled = np.tile(table, 2)
        for row, base, modulus in zip(doubled, BASES, MODULI):
            row[old_size:] = (
                row[:old_size]
                * np.uint64(pow(base, sign * old_size, modulus))
                % np.uint64(modulus)
            )
        return doubled


class PrefixHashes:
    """Prefix hash arrays for a concatenated batch of texts. All methods are vectorized over the batch.

    For each modulus, the hash of the code points c[0], c[1], ... is sum(c[i] * base ** i) % modulus.
    """

    def __init__(self, texts: pa.Array, powers: _PowerCache):
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        powers.cover(len(code_points))
        self.sizes = np.array([len(string) for string in strings], np.int64)
        self._origins = sizes_to_offsets(self.sizes)[:-1]
        self._inverse = powers.inverse
        # Each term is below 2**31, so modular reduction of the sums can be deferred until a span is hashed.
        self._prefixes = np.zeros((len(MODULI), len(code_points) + 1), np.uint64)
        for prefixes, base_powers, modulus in zip(
            self._prefixes, powers.forward, map(np.uint64, MODULI)
        ):
            terms = np.multiply(
                code_points, base_powers[: len(code_points)], dtype=np.uint64
            )
            np.cumsum(np.remainder(terms, modulus, out=terms), out=prefixes[1:])

    def of_spans(
        self,
        starts: np.ndarray | int,
        lengths: np.ndarray,
        row_idx: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the hashes, per modulus, of one span in each text, or in each text selected by ``row_idx``."""
        offsets = (
            self._origins if row_idx is None else self._origins[row_idx]
        ) + starts
        moduli = np.array(MODULI, np.uint64)[:, None]
        shifted = (
            self._prefixes[:, offsets + lengths] - self._prefixes[:, offsets]
        ) % moduli
        return shifted * self._inverse[:, offsets] % moduli

    def fingerprints(self) -> list[str]:
        return _format_fingerprints(self.sizes, self.of_spans(0, self.sizes))

    def common_extension(
        self,
        start: np.ndarray | int,
        other: "PrefixHashes",
        other_start: np.ndarray | int,
    ):
        """Return the longest common extension of each pair of texts, from offsets ``start`` and ``other_start``."""
        limits = np.minimum(self.sizes - start, other.sizes - other_start)
        return _longest_match_lengths(
            limits, lambda n: self.of_spans(start, n) == other.of_spans(other_start, n)
        )

    def common_suffix(self, other: "PrefixHashes") -> np.ndarray:
        limits = np.minimum(self.sizes, other.sizes)
        return _longest_match_lengths(
            limits,
            lambda n: self.of_spans(self.sizes - n, n)
            == other.of_spans(other.sizes - n, n),
        )


def _longest_match_lengths(
    limits: np.ndarray, hashes_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find each pair's greatest length, up to its limit, at which all hashes match, by vectorized binary search."""
    low, high = np.zeros_like(limits), limits
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = hashes_match(mid).all(axis=0)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def _format_fingerprints(lengths: np.ndarray, hashes: np.ndarray) -> list[str]:
    return [
        row.tobytes().hex()
        for row in np.vstack([lengths.astype(np.uint64), hashes]).T.astype(">u4")
    ]


def _to_offset(column: Column) -> Column:
    return zeroifnull(column.cast("bigint"))
