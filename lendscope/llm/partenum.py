"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) and parity sketches for sets of hashes.

Two sets meet a Jaccard threshold if and only if their Hamming distance is at most k, where k depends on their
sizes. The hash range is partitioned into groups and each group into ``parts``. With enough groups, some group must
contain at most ``spoiled`` of the k differences. A signature hashes a set's elements in one group, excluding
``spoiled`` of its parts. All such combinations are enumerated, so the two sets are guaranteed to share a signature.
"""

from bisect import bisect_left
from fractions import Fraction
from itertools import combinations

import numpy as np

from lendscope.llm.shingles import GOLDEN_RATIO_MULTIPLIER

# Maximum sketch size. A capped sketch prunes fewer pairs, but still never prunes a true match.
MAX_SKETCH_BITS = 1 << 16


class PartEnum:
    """Signature scheme for a Jaccard threshold. More ``parts`` give more signatures and fewer false positives."""

    def __init__(self, threshold: float, parts: int = 3, spoiled: int = 1):
        if not 0 < threshold <= 1 or not 0 <= spoiled < parts:
            raise ValueError(
                "the threshold must lie in (0, 1], and fewer than all parts may be spoiled"
            )
        self.shared, self.whole = (
            Fraction(str(threshold)).limit_denominator(10**6).as_integer_ratio()
        )
        self.parts, self.spoiled = parts, spoiled
        subsets = list(combinations(range(parts), parts - spoiled))
        self.subsets = np.array(
            [[part in subset for subset in subsets] for part in range(parts)], np.uint64
        )
        # Upper bound of each size band. Bands are wide enough that similar sets fall in the same or adjacent bands.
        growth_factor = max(Fraction(self.whole, self.shared) ** 2, Fraction(11, 10))
        self.tops = [1]
        while self.tops[-1] < 1 << 31:
            self.tops.append(int((self.tops[-1] + 1) * growth_factor))

    def tolerance(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum Hamming distance between two matching sets, given the sum of their sizes."""
        return total_size * (self.whole - self.shared) // (self.whole + self.shared)

    def signatures(self, hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the signatures of a sorted set and the minimum number it shares with any matching set.

        A pair is matched in the size band of its smaller set, so a set near its band's lower bound also emits
        signatures for the band below. A set small enough to match only identical sets has no signatures.
        """
        size = len(hashes)
        band = bisect_left(self.tops, size)
        max_match_sizes = {band: self._largest_partner(size)}
        if band and size <= self._largest_partner(self.tops[band - 1]):
            max_match_sizes[band - 1] = self.tops[band - 1]
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), hashes.cumsum()))
        band_signatures = [
            self._sign(hashes, prefix_sums, band_index, max_distance)
            for band_index, match_size in max_match_sizes.items()
            if (max_distance := self.tolerance(size + match_size))
        ]
        return (
            np.concatenate([hashes[:0], *band_signatures]).view(np.int64),
            self._layout(min(max_match_sizes))[1],
        )

    def _largest_partner(self, size: int) -> int:
        return size * self.whole // self.shared

    def _layout(self, band: int) -> tuple[int, int]:
        """Return a band's group count and the minimum number of signatures that its matching sets share."""
        max_distance = self.tolerance(
            self.tops[band] + self._largest_partner(self.tops[band])
        )
        min_shared = 1 + max_distance // 8
        return (max_distance + min_shared + max_distance // 20) // (
            self.spoiled + 1
        ) + 2, min_shared

    def _sign(
        self, hashes: np.ndarray, prefix_sums: np.ndarray, band: int, max_distance: int
    ) -> np.ndarray:
        n_groups, min_shared = self._layout(band)
        n_buckets = n_groups * self.parts
        starts = hashes.searchsorted(
            np.arange(n_buckets, dtype=np.uint64) * np.uint64((1 << 64) // n_buckets)
        )
        ends = np.concatenate((starts[1:], [len(hashes)]))
        subset_sums = (prefix_sums[ends] - prefix_sums[starts]).reshape(
            n_groups, self.parts
        ) @ self.subsets
        salts = np.arange(
            band << 40, (band << 40) + subset_sums.size, dtype=np.uint64
        ).reshape(subset_sums.shape)
        signatures = subset_sums + salts * GOLDEN_RATIO_MULTIPLIER

        # Unrelated sets collide on empty signatures, so omit them if the non-empty ones suffice. Changing all of a
        # group's non-empty signatures requires a difference in every non-empty part, or in more than ``spoiled`` parts.
        n_nonempty_parts = (ends > starts).reshape(n_groups, self.parts).sum(axis=1)
        n_required = (
            np.minimum(n_nonempty_parts, self.spoiled + 1)
            .cumsum()
            .searchsorted(max_distance + min_shared)
            + 1
        )
        return (
            signatures[:n_required][subset_sums[:n_required] != 0]
            if n_required <= n_groups
            else signatures.ravel()
        )


def parity_sketch(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each element flips one bit. The distance between sketches never exceeds the sets'."""
    n_bits = min(max(64, 2 << len(hashes).bit_length()), MAX_SKETCH_BITS)
    return np.packbits(
        np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def sketch_distances(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Return a lower bound on the Hamming distance between the sets for each pair of left and right sketches."""
    n_words = min(map(len, left + right)) // 8
    right_folded = _fold_sketches(right, n_words)
    return np.array(
        [
            np.bitwise_count(right_folded ^ row).sum(axis=1, dtype=np.int32)
            for row in _fold_sketches(left, n_words)
        ]
    )


def _fold_sketches(sketches: list[bytes], n_words: int) -> np.ndarray:
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, n_words))
            for sketch in sketches
        ]
    )
