"""Fuzzy hashing with the binary Golay code, which has 4,096 codewords of 23 bits.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one codeword. Two words at distance 2
or less are both within distance 1 of some word, and so within distance 4 of that word's codeword. Each word has one
or six codewords within distance 4. Using their indices as hash keys guarantees that such a pair shares a key.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
_GENERATOR_POLYNOMIAL = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_RADIUS = 4
_MAX_NEARBY_CODEWORDS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of weight up to `_RADIUS`, padded with -1."""
    error_positions = (
        bits
        for weight in range(_RADIUS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    table = np.full((2**_CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1, np.int32)
    for pattern, syndrome in zip(error_patterns, _compute_syndromes(error_patterns)):
        table[syndrome, table[syndrome].argmin()] = pattern
    return table


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per word with the indices of codewords within Hamming distance 4, padded with negative values."""
    words = words.astype(np.int32)
    return (
        words[:, None] ^ _CORRECTION_TABLE[_compute_syndromes(words)]
    ) >> _CHECK_BITS
