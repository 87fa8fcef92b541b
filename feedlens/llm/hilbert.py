"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``points`` on a grid of ``2**bits`` cells per side.

    Consecutive indices map to adjacent cells. Dimensions times ``bits`` must not exceed 63.
    """
    axes = points.T.astype(np.int64, order="C")
    gray_code = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            gray_code = (gray_code << 1) | is_bit_set
            # Reflect or rotate the lower levels so that the curves of adjacent subcubes connect.
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
