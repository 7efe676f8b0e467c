"""A 64-bit mixing function for NumPy arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64) + _INCREMENT
    mixed = (mixed ^ mixed >> 30) * _FIRST
    mixed = (mixed ^ mixed >> 27) * _SECOND
    return mixed ^ mixed >> 31
