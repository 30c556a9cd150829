"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Two words one
bit apart either share a codeword, or are each at distance 3 from their own and 4 from the other's.
A word's *indices* (at most six) identify its own codeword and all smaller ones within distance 4,
so words at most one bit apart always share an index (based on Berkovich and El-Qawasmeh,
"Reversing the Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).

A fingerprint is split into three segments. With three bit errors, either each segment has one, or
one segment has none and another has at most one. Each case has its own table of keys.
"""

from functools import cached_property
from itertools import combinations, permutations

import numpy as np

MAX_ERRORS = 3

# Code length, dimension and generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
WORD_BITS = 23
INDEX_BITS = 12
GENERATOR = 0b110001110101

_CHECK_BITS = WORD_BITS - INDEX_BITS

# Per-segment match modes for each table. The last segment has only 18 bits and is zero-padded.
_EXACT, _FUZZY, _IGNORED = range(3)
_TABLES = ((_FUZZY,) * 3, *permutations((_EXACT, _FUZZY, _IGNORED)))

# Number of low-order content bits in a key. The table id is stored in the bits above them.
_CONTENT_BITS = 3 * INDEX_BITS


class GolayHash:
    """Syndrome decoder backed by a lazily built lookup table of low-weight error patterns."""

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Return one row of codeword indices per 23-bit word, padded with -1."""
        errors = self._errors_by_syndrome[_compute_syndromes(words)]
        # The upper 12 bits uniquely identify a codeword.
        candidates = (words[:, None] ^ errors) >> _CHECK_BITS
        return np.where(
            (errors >= 0) & (candidates <= candidates[:, :1]), candidates, -1
        )

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of input positions and hash keys, about 50 per fingerprint.

        Any two fingerprints that differ in at most ``MAX_ERRORS`` bits share at least one key.
        """
        shifts = np.arange(3, dtype=np.uint64)[:, None] * WORD_BITS
        segments = ((fingerprints.view(np.uint64) >> shifts) % 2**WORD_BITS).astype(
            np.int64
        )
        indices = [self.indices(segment) for segment in segments]
        tables = []
        for table_id, match_modes in enumerate(_TABLES):
            positions = np.arange(len(fingerprints))
            keys = np.zeros(len(fingerprints), np.int64)
            for mode, segment, segment_indices in zip(match_modes, segments, indices):
                if mode == _EXACT:
                    keys = keys << WORD_BITS | segment[positions]
                elif mode == _FUZZY:
                    rows, cols = np.nonzero(segment_indices[positions] >= 0)
                    positions = positions[rows]
                    keys = keys[rows] << INDEX_BITS | segment_indices[positions, cols]
            tables.append((positions, keys | table_id << _CONTENT_BITS))
        return tuple(map(np.concatenate, zip(*tables)))

    @cached_property
    def _errors_by_syndrome(self) -> np.ndarray:
        """Error patterns per syndrome: the one of weight <= 3, then any of weight 4, padded with -1."""
        bit_subsets = (
            bits
            for weight in range(5)
            for bits in combinations(range(WORD_BITS), weight)
        )
        errors = np.array([sum(1 << bit for bit in bits) for bits in bit_subsets])
        errors = errors[_compute_syndromes(errors).argsort(kind="stable")]
        syndromes = _compute_syndromes(errors)
        table = np.full((2**_CHECK_BITS, 6), -1)
        table[syndromes, np.arange(len(errors)) - syndromes.searchsorted(syndromes)] = (
            errors
        )
        return table


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after polynomial division by the generator."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift)) * (GENERATOR << shift)
    return words
