"""Sets of word shingles, and their one-permutation MinHash sketches.

See Li, Owen and Zhang, "One permutation hashing" (2012), and Shrivastava, "Optimal densification for fast and accurate
minwise hashing" (2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverlake.llm.words import Words, splitmix64


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.run_hashes(shingle_size)
    starts = np.cumsum(words.counts) - words.counts
    stops = starts + np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    return [
        sorted_distinct(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return int(np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b))


class OnePermutationHasher:
    """Splits the range of one hash into ``bands * rows`` bins, and takes each bin's minimum as a MinHash value."""

    def __init__(self, bands: int, rows: int) -> None:
        num_bins = bands * rows
        self._bands = bands
        self._floors = np.array(
            [(i << 64) // num_bins for i in range(num_bins)], np.uint64
        )
        self._probes = (
            splitmix64(np.arange(num_bins * num_bins))
            .reshape(num_bins, num_bins)
            .argsort(axis=1)
        )
        self._factors = splitmix64(
            np.arange(num_bins) + num_bins * num_bins
        ) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified MinHash signature.

        Each empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all sets.
        """
        min_idx = shingles.searchsorted(self._floors)
        non_empty = min_idx < np.append(min_idx[1:], len(shingles))
        probes = self._probes[~non_empty]
        min_idx[~non_empty] = min_idx[
            probes[np.arange(len(probes)), non_empty[probes].argmax(axis=1)]
        ]
        return shingles[min_idx]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        return (
            (self.signature(shingles) * self._factors)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
