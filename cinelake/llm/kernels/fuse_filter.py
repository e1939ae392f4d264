"""Binary fuse filters (Graf and Lemire, 2022): static membership filters, about 9 bits per key."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class FuseFilter:
    """A filter that stores each key's fingerprint as the XOR of three cells in adjacent segments.

    There are no false negatives, and the false positive rate is 1 in 256.
    """

    seed: int
    segment: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        # Sizing formulas from the paper for 3-wise filters.
        segment_length = 2 ** min(int(log_size / math.log(3.33) + 2.25), 16)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        n_cells = max(math.ceil(capacity / segment_length), 3) * segment_length
        candidates = (
            cls(seed, segment_length, np.zeros(n_cells, np.uint8)) for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false for keys that are definitely not in the set."""
        positions, fingerprints = self._hash(keys)
        return np.bitwise_xor.reduce(self.cells[positions], axis=1) == fingerprints

    def _hash(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = _fmix64(keys.view(np.uint64) + np.uint64(self.seed))
        first = (hashes >> 32) * (len(self.cells) - 2 * self.segment) >> 32
        second = (first + self.segment) ^ (hashes >> 16) % self.segment
        third = (first + 2 * self.segment) ^ hashes % self.segment
        positions = np.stack([first, second, third], axis=1).astype(np.int64)
        return positions, _fmix64(hashes).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse; false on failure."""
        positions, fingerprints = self._hash(keys)
        key_counts = np.bincount(positions.ravel(), minlength=len(self.cells))
        # Once a cell has only one key left, the sum of its key indices identifies that key.
        index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(index_sums, positions.ravel(), np.arange(len(keys)).repeat(3))
        peel_rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(index_sums[singletons], return_index=True)
            peel_rounds.append((peeled, singletons[first_indices]))
            affected_cells = positions[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(index_sums, affected_cells, peeled.repeat(3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, target_cells in reversed(peel_rounds):
            partial_xor = np.bitwise_xor.reduce(self.cells[positions[peeled]], axis=1)
            self.cells[target_cells] = fingerprints[peeled] ^ partial_xor
        return True


def _fmix64(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 64-bit finalizer, using its published multipliers."""
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> 33) * np.uint64(multiplier)
    return values ^ values >> 33
