"""Deterministic random sampling keyed by vessel ID, independent of row partitioning."""

import math

import numpy as np

# Shifts and multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
_HASH_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def uniform(ids: np.ndarray, *seed: int) -> np.ndarray:
    """Return a value in [0, 1) per ID. Each non-negative ``seed`` gives an independent draw."""
    hashes = ids.astype(np.uint64) ^ np.random.SeedSequence(seed).generate_state(
        1, np.uint64
    )
    for shift, multiplier in _HASH_MIX_STEPS:
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    return (hashes >> np.uint64(11)) / 2.0**53


def bootstrap_counts(ids: np.ndarray, *seed: int) -> np.ndarray:
    """Return the number of times each ID occurs in a bootstrap sample, drawn from Poisson(1)."""
    return np.searchsorted(_POISSON_CDF, uniform(ids, *seed), side="right")
