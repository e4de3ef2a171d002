"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert Curve" (2004)."""

import numpy as np


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below 2**`bits`, up to 63 bits per row in total."""
    axes = points.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - is_bit_set)
            axes[0] ^= low_bits_mask * is_bit_set | swap_mask
            axis ^= swap_mask

    # The interleaved bits of the transformed coordinates are the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
