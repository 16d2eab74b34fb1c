"""Parity sketches of shingle sets, used to bound Jaccard similarity.

A sketch is an array of 64-bit blocks. Each shingle is hashed to one block and XORed into it, so shingles shared by two
sets cancel out and their sketches can differ only in blocks that contain a shingle from the symmetric difference. The
Hamming distance between two sketches is therefore a lower bound on the size of that difference.

Each block has two words. In the bit word, a shingle flips a single bit, which makes the bitwise distance a tight bound.
In the key word, the shingle's full hash is XORed in, so that even across billions of sets two blocks are equal only
if they contain the same shingles.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

from loanloom.llm.shingles import (
    ODD_MULTIPLIER,
    count_overlap,
    mix_hashes,
    shingle_set,
    split_on_whitespace,
)

# Maximum set size for each band. The band index is stored in the lowest bits of a block's key.
BAND_LIMITS = [ceil(1.5**band) for band in range(64)]
BAND_MASK = len(BAND_LIMITS) - 1

# Blocks per allowed differing shingle. The extra blocks let a set skip its most frequent ones, such as empty blocks.
BLOCKS_PER_DIFFERENCE = 1.25


def _xor_into_blocks(
    shingles: np.ndarray, bit_patterns: np.ndarray, num_blocks: int
) -> np.ndarray:
    words = np.zeros(num_blocks, np.uint64)
    np.bitwise_xor.at(
        words,
        (((shingles >> 32) * np.uint64(num_blocks)) >> 32).astype(np.intp),
        bit_patterns,
    )
    return words


def build_parity_sketch(shingles: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return the bit words of a shingle set's sketch."""
    return _xor_into_blocks(shingles, np.uint64(1) << (shingles & 63), num_blocks)


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the number of bits in which each row of `sketches` differs from `sketch`."""
    return np.bitwise_count(sketches ^ sketch).sum(axis=-1, dtype=np.int64)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of `width`-word shingles have a Jaccard index of `percent` or more."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the shingle set of a text."""
        return shingle_set(split_on_whitespace(text), self.width)

    def bands(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield the size bands in which a set of this size can match. A pair is compared in its smaller set's band.

        Each item is (band, number of sketch blocks, maximum symmetric difference from a matching set).
        """
        if not size:
            return
        min_match_size = -(-size * self.percent // 100)
        for band in range(
            bisect_left(BAND_LIMITS, min_match_size), bisect_left(BAND_LIMITS, size) + 1
        ):
            num_blocks = ceil(
                BLOCKS_PER_DIFFERENCE * (self._tolerance(BAND_LIMITS[band]) + 1)
            )
            yield band, num_blocks, self._tolerance(min(size, BAND_LIMITS[band]))

    def block_keys(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each band, yield one join key per sketch block and the number of keys that can safely be dropped.

        By the pigeonhole principle, a similar set shares more keys than can be dropped.
        """
        for band, num_blocks, tolerance in self.bands(len(shingles)):
            position_salts = (
                np.arange(1, num_blocks + 1, dtype=np.uint64) * ODD_MULTIPLIER
            )
            keys = mix_hashes(
                _xor_into_blocks(shingles, shingles, num_blocks) + position_salts
            ).view(np.int64)
            yield keys & ~BAND_MASK | band, num_blocks - tolerance - 1

    def permits(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets with this symmetric difference and combined size meet the similarity threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)

    def verified_jaccard(self, left: np.ndarray, right: np.ndarray) -> float | None:
        """Return the exact Jaccard index of two sets, or None if it is below the threshold."""
        overlap = count_overlap(left, right)
        total_size = len(left) + len(right)
        return (
            overlap / (total_size - overlap)
            if self.permits(total_size - 2 * overlap, total_size)
            else None
        )

    def _tolerance(self, smaller_size: int) -> int:
        return smaller_size * (100 - self.percent) // self.percent
