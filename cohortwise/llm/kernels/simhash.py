"""SimHash fingerprints of word windows (Charikar, 2002), and an index of benchmark items by fingerprint."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortwise.llm.kernels.arrays import (
    lengths_to_offsets,
    lists_from_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    to_struct_array,
    run_starts,
    slices_by_size,
)
from cohortwise.llm.kernels.words import Words, factorize, extract_normalized_words

MAX_WEIGHT = 8
# Keeps the per-bit sums within 16 bits. Longer items are matched by their first and last windows, then fully verified.
_MAX_WINDOW = 4_000
_N_BLOCKS = 4
_WINDOWS_PER_BATCH = 4_096
_ENTRIES_PER_BATCH = 500_000


@dataclass(frozen=True)
class WordWeights:
    """Weights from 1 to ``MAX_WEIGHT``: one per word in ``listed``, then a default for out-of-vocabulary words."""

    listed: pd.Index
    weights: np.ndarray

    def of(self, words: Words) -> np.ndarray:
        """Look up the weight of each word."""
        return self.weights[self.listed.get_indexer(words.hashes)]


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: list[int]
) -> list[np.ndarray]:
    """Compute the SimHash of every full sliding window of words, returning one array per window size."""
    results = [
        np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in window_sizes
    ]
    # Each word contributes plus or minus its weight to each bit. A bias of MAX_WEIGHT keeps contributions
    # non-negative, so four 16-bit sums can be packed into one 64-bit integer.
    signs = 2 * np.unpackbits(np.arange(256, dtype=np.uint8)).astype(int) - 1
    lookup_table = (
        (MAX_WEIGHT + np.outer(np.arange(MAX_WEIGHT + 1), signs))
        .astype(np.uint16)
        .reshape(-1, 8)
    )
    for start in range(0, len(hashes), _WINDOWS_PER_BATCH):
        chunk = slice(start, start + _WINDOWS_PER_BATCH + max(window_sizes, default=0))
        contributions = lookup_table.take(
            256 * weights[chunk, None] + hashes[chunk, None].view(np.uint8), axis=0
        )
        prefix_sums = np.zeros((len(contributions) + 1, 16), np.uint64)
        np.cumsum(
            contributions.reshape(-1, 64).view(np.uint64), axis=0, out=prefix_sums[1:]
        )
        for size, fingerprints in zip(window_sizes, results):
            out = fingerprints[start : start + _WINDOWS_PER_BATCH]
            window_sums = prefix_sums[size : size + len(out)] - prefix_sums[: len(out)]
            out[:] = np.packbits(window_sums.view(np.uint16) > MAX_WEIGHT * size).view(
                np.uint64
            )
    return results


class HammingIndex:
    """Multi-index hashing for Hamming radius search over fingerprints (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one of their four 16-bit
    blocks. Each block is indexed under every value within that distance, so a search takes four table lookups and
    has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.stored = fingerprints
        self.radius = radius
        self.tables = []
        values = np.arange(1 << 16, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _N_BLOCKS]
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            counts = np.bincount(keys, minlength=len(values))
            self.tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and stored indices of pairs within the radius. A pair appears once per matching block."""
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self.tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.int64)
            starts = offsets[keys]
            counts = offsets[keys + 1] - offsets[keys]
            for chunk in slices_by_size(counts, _ENTRIES_PER_BATCH):
                query_idx = np.repeat(hits[chunk], counts[chunk])
                stored_idx = entries[concat_ranges(starts[chunk], counts[chunk])]
                matches = np.flatnonzero(
                    np.bitwise_count(queries[query_idx] ^ self.stored.take(stored_idx))
                    <= self.radius
                )
                yield query_idx[matches], stored_idx[matches]


class ItemIndex:
    """An index for finding approximate matches of benchmark items in texts.

    Items of similar length share a window size, at least four fifths of that length, which keeps the number of
    sizes small. Each item is indexed by the fingerprints of its first and last windows.
    """

    def __init__(
        self,
        ids: pa.Array,
        texts: pa.Array,
        weighting: WordWeights,
        radius: int,
        shingle_words: int,
    ):
        words = extract_normalized_words(texts, with_digits=True)
        weights = weighting.of(words)
        self.ids = ids
        self.lengths = words.counts
        self.weighting = weighting
        self.shingle_words = shingle_words
        span_idx, shingles, shingle_weights = self._shingles(
            words, weights, words.bounds[:-1], words.bounds[1:]
        )
        self.item_shingles = pd.Index(shingles + mix64(span_idx))
        self.item_masses = np.bincount(span_idx, shingle_weights, len(texts))
        self.by_size = {}
        window_sizes = _window_sizes(self.lengths) * (self.lengths >= shingle_words)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            items = np.repeat(np.flatnonzero(window_sizes == size), 2)
            offsets = (self.lengths[items] - size) * (np.arange(len(items)) % 2)
            word_idx = concat_ranges(
                words.bounds[items] + offsets, np.full(len(items), size)
            )
            fingerprints = compute_fingerprints(
                words.hashes[word_idx], weights[word_idx], [size]
            )[0][::size].copy()
            self.by_size[size] = HammingIndex(fingerprints, radius), items, offsets

    def matches(self, texts: pa.Array, min_similarity: float) -> pa.Array:
        """Return the items found in each text, with the best-matching span for each item."""
        words = extract_normalized_words(texts, with_digits=True)
        weights = self.weighting.of(words)
        text_idx, items, aligned_starts = self._candidates(words, weights)
        starts = np.maximum(aligned_starts, words.bounds[text_idx])
        ends = np.minimum(
            aligned_starts + self.lengths[items], words.bounds[text_idx + 1]
        )
        similarities = np.empty(len(items))
        for chunk in slices_by_size(ends - starts, _ENTRIES_PER_BATCH):
            similarities[chunk] = self._similarities(
                words, weights, items[chunk], starts[chunk], ends[chunk]
            )
        order = np.lexsort((-similarities, items, text_idx))
        best = order[run_starts(text_idx[order]) | run_starts(items[order])]
        best = best[similarities[best] >= min_similarity]
        text_starts = words.bounds[text_idx[best]]
        best_matches = to_struct_array(
            item_id=self.ids.take(items[best]),
            similarity=similarities[best],
            start=starts[best] - text_starts,
            end=ends[best] - text_starts,
        )
        return lists_from_offsets(
            np.searchsorted(text_idx[best], np.arange(len(texts) + 1)), best_matches
        )

    def _candidates(self, words: Words, weights: np.ndarray) -> np.ndarray:
        """Return the distinct (text, item, aligned item start) triples for windows within an item's Hamming radius."""
        candidates = [np.empty((3, 0), np.int64)]
        for size, fingerprints in zip(
            self.by_size,
            compute_fingerprints(words.hashes, weights, list(self.by_size)),
        ):
            index, items, offsets = self.by_size[size]
            for positions, stored_idx in index.search(fingerprints):
                text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
                in_bounds = positions + size <= words.bounds[text_idx + 1]
                candidates.append(
                    np.stack(
                        [text_idx, items[stored_idx], positions - offsets[stored_idx]]
                    )[:, in_bounds]
                )
        return np.unique(np.concatenate(candidates, axis=1), axis=1)

    def _similarities(self, words: Words, weights, items, starts, ends) -> np.ndarray:
        """Compute the weighted Jaccard similarity between the shingles of each span and its candidate item."""
        span_idx, shingles, shingle_weights = self._shingles(
            words, weights, starts, ends
        )
        is_shared = (
            self.item_shingles.get_indexer(shingles + mix64(items)[span_idx]) >= 0
        )
        overlap = np.bincount(span_idx, shingle_weights * is_shared, len(items))
        return overlap / (
            np.bincount(span_idx, shingle_weights, len(items))
            + self.item_masses[items]
            - overlap
        )

    def _shingles(
        self, words: Words, weights, starts, ends
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the span index, hash and total word weight of each distinct shingle in each span."""
        counts = np.maximum(ends - starts - self.shingle_words + 1, 0)
        span_idx = parent_indices(counts)
        positions = concat_ranges(starts, counts)
        shingles = np.zeros(len(span_idx), np.uint64)
        shingle_weights = np.zeros(len(span_idx))
        for offset in range(self.shingle_words):
            shingles = mix64(shingles + words.hashes[positions + offset])
            shingle_weights += weights[positions + offset]
        unique_idx, _ = factorize(shingles + mix64(span_idx))
        return span_idx[unique_idx], shingles[unique_idx], shingle_weights[unique_idx]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T


def _window_sizes(lengths: np.ndarray) -> np.ndarray:
    sizes = [0]
    while (next_size := sizes[-1] * 5 // 4 + 1) <= _MAX_WINDOW:
        sizes.append(next_size)
    return np.array(sizes)[np.searchsorted(sizes, lengths, side="right") - 1]
