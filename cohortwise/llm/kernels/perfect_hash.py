"""A minimal perfect hash function (Limasset, Rizk, Chikhi and Peterlongo, 2017) over composite integer keys."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cohortwise.llm.kernels.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Compute a 64-bit hash of each row of ``keys``. Different seeds produce independent hashes."""
    hashes = mix64(np.full(len(keys), seed))
    for column in keys.T:
        hashes = mix64(hashes ^ column.astype(np.uint64))
    return hashes


@dataclass(frozen=True)
class PerfectHash:
    """Maps a fixed set of ``n`` keys to unique indices from 0 to ``n - 1``, using under seven bits per key.

    Each level hashes keys into a bit array. Keys without a collision set their bit, and colliding keys fall through
    to a smaller level. A key's index is the rank of its bit (the number of set bits before it). A lookup probes
    1.6 levels on average.
    """

    level_bounds: np.ndarray
    words: np.ndarray
    set_before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function from distinct keys, one per row."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys are not distinct.")
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            slots = (hash_keys(keys, len(levels)) % n_bits).view(np.int64)
            is_singleton = np.bincount(slots, minlength=n_bits) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[slots]]
        words = np.concatenate([np.empty(0, np.uint64), *levels])
        return cls(
            lengths_to_offsets([len(level) for level in levels]),
            words,
            lengths_to_offsets(np.bitwise_count(words))[:-1],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a hash function written by ``to_bytes``."""
        values = np.frombuffer(data, "<i8")
        words, ranks = np.split(values[1 + values[0] :], 2)
        return cls(values[1 : 1 + values[0]], words.view("<u8"), ranks)

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit integers: the length of ``level_bounds``, then the three arrays."""
        parts = (
            [len(self.level_bounds)],
            self.level_bounds,
            self.words.view(np.int64),
            self.set_before,
        )
        return np.concatenate(parts).astype("<i8").tobytes()

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up the index of each key.

        An unknown key maps to -1 or to another key's index, so callers store fingerprints to detect false positives.
        """
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(np.diff(self.level_bounds).tolist()):
            if not len(pending):
                break
            slots = hash_keys(keys[pending], level) % (64 * n_words)
            word = self.level_bounds[level] + (slots >> 6).view(np.int64)
            bit = np.uint64(1) << (slots & 63)
            is_set = self.words[word] & bit != 0
            indices[pending[is_set]] = (
                self.set_before[word] + np.bitwise_count(self.words[word] & (bit - 1))
            )[is_set]
            pending = pending[~is_set]
        return indices
