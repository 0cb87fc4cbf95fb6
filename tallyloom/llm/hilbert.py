"""Hilbert curve sort keys that cluster documents with similar tokens."""

import numpy as np

from tallyloom.llm.words import mix64

_BUCKETS = 1024
_KEY_BITS = 63


def hilbert_keys(
    token_ids: np.ndarray, doc_lengths: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return each document's Hilbert key, given the concatenated token ids and the token count per document."""
    bits = min(_KEY_BITS // dimensions, 16)
    # The coordinates are approximately standard normal, so this transform spreads them evenly over the unit cube.
    unit_coords = (1 + np.tanh(0.8 * project(token_ids, doc_lengths, dimensions))) / 2
    return hilbert_index(
        np.minimum((unit_coords * 2**bits).astype(np.int64), 2**bits - 1), bits
    )


def project(
    token_ids: np.ndarray, doc_lengths: np.ndarray, dimensions: int
) -> np.ndarray:
    """Feature-hash each document's token counts into a signed unit vector and apply a random sign projection.

    Square-root scaling keeps the most frequent tokens from dominating. The scaled values are rounded to integers so
    that their sums are exact and a document's projection does not depend on its batch.
    """
    hashes = mix64(np.arange(1, int(token_ids.max(initial=0)) + 2, dtype=np.uint64))
    signed_buckets = (hashes % np.uint64(2 * _BUCKETS)).astype(np.int64)
    flat_idx = np.repeat(
        np.arange(len(doc_lengths)) * 2 * _BUCKETS, doc_lengths
    ) + signed_buckets.take(token_ids)
    counts = np.bincount(flat_idx, minlength=len(doc_lengths) * 2 * _BUCKETS).reshape(
        -1, 2, _BUCKETS
    )
    signed_counts = counts[:, 0] - counts[:, 1]
    vectors = np.copysign(np.rint(16 * np.sqrt(np.abs(signed_counts))), signed_counts)
    sign_bits = mix64(
        np.arange(1, _BUCKETS * dimensions + 1, dtype=np.uint64)
    ) >> np.uint64(63)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return (
        vectors
        @ (2.0 * sign_bits.reshape(dimensions, _BUCKETS).T - 1)
        / np.maximum(norms, 1)[:, None]
    )


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = list(coords.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Undo the curve's rotation in this cell: reflect the first axis, or swap it with the current one.
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    gray = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = (gray << 1) | ((axis >> level) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
