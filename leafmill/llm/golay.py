"""Fuzzy hashing with the perfect binary Golay code, which has 4,096 codewords of 23 bits.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its nearest codeword. So if two words differ in
``e`` bits, the nearest codeword of one is within distance ``3 + e`` of the other.
"""

from itertools import combinations

import numpy as np

from leafmill.llm.arrays import RaggedArray

WORD_BITS = 23
INDEX_BITS = 12
RADIUS = 3

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial. Codewords have a zero syndrome."""
    remainders = words.astype(np.int32)
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= ((remainders >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


class ListDecoder:
    """Finds codewords within Hamming distance ``3 + extra_radius`` using error pattern tables indexed by syndrome."""

    def __init__(self, extra_radius: int):
        weight_groups = [
            range(RADIUS + 1),
            *([RADIUS + extra] for extra in range(1, extra_radius + 1)),
        ]
        self._errors = [self._by_syndrome(weights) for weights in weight_groups]

    @staticmethod
    def _by_syndrome(weights: range | list[int]) -> RaggedArray:
        bit_masks = [1 << bit for bit in range(WORD_BITS)]
        errors = np.array(
            [
                sum(error_bits)
                for weight in weights
                for error_bits in combinations(bit_masks, weight)
            ],
            np.int32,
        )
        error_syndromes = syndromes(errors)
        return RaggedArray.of_lengths(
            errors[np.argsort(error_syndromes)],
            np.bincount(error_syndromes, minlength=1 << _CHECK_BITS),
        )

    def nearby(self, words: np.ndarray, extra_distance: int) -> RaggedArray:
        """Return the indices of the codewords at Hamming distance exactly ``3 + extra_distance`` from each word.

        If ``extra_distance`` is 0, return the index of the nearest codeword instead.
        """
        errors = self._errors[extra_distance].take(syndromes(words))
        return RaggedArray(
            (np.repeat(words, errors.lengths) ^ errors.values) >> _CHECK_BITS,
            errors.offsets,
        )
