"""A covering code for 64-bit words, whose codewords serve as anchors.

Each word is split into blocks of 23, 23, 15 and 3 bits, each covered by a perfect code. Their
direct sum has 2**36 anchors and a covering radius of 8. The anchors are never enumerated; those
near a word are computed from its syndromes.
"""

from dataclasses import dataclass

import numpy as np

from motivemap.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class PerfectCode:
    """A cyclic binary code in which every word lies within ``radius`` of exactly one codeword."""

    length: int
    radius: int
    generator: int

    @property
    def check_bits(self) -> int:
        """Number of parity bits, which are the low bits of a codeword."""
        return self.generator.bit_length() - 1

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's remainder modulo the generator polynomial (0 for codewords)."""
        for shift in reversed(range(self.length - self.check_bits)):
            words = words ^ (words >> (shift + self.check_bits)) * (
                self.generator << shift
            )
        return words


GOLAY = PerfectCode(length=23, radius=3, generator=0b110001110101)
HAMMING = PerfectCode(length=15, radius=1, generator=0b10011)
REPETITION = PerfectCode(length=3, radius=1, generator=0b111)
BLOCKS = (GOLAY, GOLAY, HAMMING, REPETITION)
ANCHOR_BITS = sum(code.length - code.check_bits for code in BLOCKS)


class Anchors:
    """Finds the anchors within the covering radius plus ``reach`` of a word.

    The radius is applied per block. This prunes only anchors that cover no point within Hamming
    distance ``reach`` of the word, and so can't produce a match.
    """

    def __init__(self, reach: int):
        self.reach = reach
        self._errors = {code: _ErrorPatterns(code, reach) for code in set(BLOCKS)}

    def around(
        self, words: np.ndarray, reach: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(word index, anchor id)`` arrays for anchors near the signed 64-bit words."""
        rows = np.arange(len(words))
        anchors = np.zeros(len(words), np.int64)
        budget = np.full(len(words), self.reach if reach is None else reach)
        for code in BLOCKS:
            block = words & ((1 << code.length) - 1)
            words = words >> code.length
            errors = self._errors[code]
            syndromes = code.syndromes(block)[rows]
            counts = errors.within[syndromes, budget]
            error_indices = concat_ranges(errors.starts[syndromes], counts)
            rows = rows.repeat(counts)
            budget = budget.repeat(counts) - errors.excess[error_indices]
            message = (block[rows] ^ errors.patterns[error_indices]) >> code.check_bits
            anchors = (
                anchors.repeat(counts) << (code.length - code.check_bits) | message
            )
        return rows, anchors

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """Return the unique anchor that covers each word."""
        return self.around(words, reach=0)[1]


class _ErrorPatterns:
    """Syndrome table of all error patterns with Hamming weight up to the radius plus ``reach``.

    Patterns are sorted by syndrome and then by ``excess``, their weight beyond the radius.
    ``within[s, e]`` counts the patterns with syndrome ``s`` and an excess of at most ``e``.
    """

    def __init__(self, code: PerfectCode, reach: int):
        weights = np.bitwise_count(np.arange(1 << code.length, dtype=np.uint32))
        patterns = np.flatnonzero(weights <= code.radius + reach).astype(np.int32)
        excess = np.maximum(weights[patterns].astype(np.int8) - code.radius, 0)
        keys = code.syndromes(patterns) * (reach + 1) + excess
        order = np.argsort(keys, kind="stable")
        counts = np.bincount(keys, minlength=(reach + 1) << code.check_bits)
        self.patterns = patterns[order]
        self.excess = excess[order]
        self.within = counts.reshape(-1, reach + 1).cumsum(axis=1)
        self.starts = lengths_to_offsets(self.within[:, -1])
