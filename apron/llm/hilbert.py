"""Hilbert curve indexing over shifted random projections of vectors."""

from typing import NamedTuple

import numpy as np

# Number of standard deviations on either side of the mean covered by a curve's grid.
_REACH = 3.0


class HilbertCurve(NamedTuple):
    """An affine map of vectors into the unit cube that a Hilbert curve fills."""

    projection: np.ndarray
    shift: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector."""
        bits = min(63 // len(self.shift), 31)
        cells = np.clip(
            (vectors @ self.projection + self.shift) * 2**bits, 0, 2**bits - 1
        )
        return hilbert_keys(cells.astype(np.int64), bits)


def fit_curves(
    sample: np.ndarray, n_curves: int, n_axes: int, seed: int
) -> list[HilbertCurve]:
    """Fit curves on random orthogonal axes biased towards the sample's high-variance directions.

    The data spans half of each axis, starting at a random offset. As a result, the large index
    jumps that separate nearby vectors fall in different places on each curve.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred, curves = sample - mean, []
    for _ in range(n_curves):
        axes, _ = np.linalg.qr(centred.T @ rng.standard_normal((len(sample), n_axes)))
        projection = axes / (4 * _REACH * ((centred @ axes).std() or 1.0))
        centre = rng.uniform(0.25, 0.75, axes.shape[1])
        curves.append(HilbertCurve(projection, centre - mean @ projection))
    return curves


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below 2 ** bits.

    Uses the transform from Skilling, "Programming the Hilbert curve".
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * level_bit

    # Interleaved level by level, the bits now form the Gray code of the index.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
