"""Word shingles (n-grams) of a single text, as 64-bit hashes or tuples of words."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, in text order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def hashed_shingle_set(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return the hashes of the shingles in :func:`shingle_set`, in ascending order."""
    hashes = np.sort(window_hashes(words, min(width, len(words)) or 1))
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def shingle_set(words: Sequence[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words. Shorter input yields one shingle, and empty input none."""
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
