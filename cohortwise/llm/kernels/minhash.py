"""Shingle sets, MinHash signatures, and the pruning and verification of LSH candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cohortwise.llm.kernels.arrays import (
    lengths_to_offsets,
    lists_from_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    to_struct_array,
    reduce_lists,
    run_starts,
    slices_by_size,
)
from cohortwise.llm.kernels.words import BATCH_BYTES, split_on_whitespace
from cohortwise.operators.components import union_sets

# Within a tile, each row is compared with all subsequent rows, except for LEFT-LEFT and RIGHT-RIGHT pairs.
LEFT, BOTH, RIGHT = -1, 0, 1

_ROWS_PER_BAND = 5
_HASHES_PER_BATCH = 32
_N_BATCHES = 8
_PAIRS_PER_BATCH = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and false negative rate for near-duplicate detection.

    Banding and pruning may each miss a pair at the threshold with ``miss_probability``. The rate is much lower
    for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "Shingles need a word; the threshold and miss probability must lie between 0 and 1."
            )

    @property
    def n_bands(self) -> int:
        """The minimum number of LSH bands needed to meet ``miss_probability`` for a pair at the threshold."""
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**_ROWS_PER_BAND))
        )

    def fewest_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each hash batch to avoid being pruned.

        Follows BayesLSH (Satuluri and Parthasarathy, 2012) with a uniform prior. Below the minimum, the posterior
        probability of reaching the threshold is less than the batch's share of ``miss_probability``. Signatures
        store one byte per hash, so unequal hashes collide with probability 1/256.
        """
        grid = (np.arange(2_000) + 0.5) / 2_000
        match_prob = grid + (1 - grid) / 256
        min_matches = []
        for n_hashes in range(
            _HASHES_PER_BATCH, _N_BATCHES * _HASHES_PER_BATCH + 1, _HASHES_PER_BATCH
        ):
            matches = np.arange(n_hashes + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_hashes - matches
            ) * np.log1p(-match_prob)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, grid + grid[0] > self.threshold].sum(
                axis=1
            ) / likelihood.sum(axis=1)
            min_matches.append(
                int(np.argmax(posterior >= self.miss_probability / _N_BATCHES))
            )
        return min_matches

    def is_reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Return whether ``numerator / denominator`` meets the threshold, using exact integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return numerator * threshold.denominator >= denominator * threshold.numerator


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, along with per-text offsets."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    remaining, hashes = words.remaining, words.hashes
    for shift in range(1, size):
        hashes = mix64(hashes)
        hashes[:-shift] += words.hashes[shift:] * (remaining[:-shift] > shift)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    hashes = mix64(hashes[concat_ranges(words.bounds[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_starts(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_offsets(reduce_lists(np.add, is_first, offsets))


def shingle_lists(texts: pa.Array, size: int) -> pa.Array:
    """Return the result of ``shingle_sets`` as an Arrow list array."""
    shingles, offsets = shingle_sets(texts, size)
    return lists_from_offsets(offsets, shingles.view(np.int64))


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute each text's shingle count, 128-bit shingle set digest, MinHash signature and LSH bucket per band."""
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    n_band_hashes = similarity.n_bands * _ROWS_PER_BAND
    signature_len = _N_BATCHES * _HASHES_PER_BATCH
    multipliers = (
        mix64(np.arange(max(n_band_hashes, signature_len))).astype(np.uint32) | 1
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    shingles32 = shingles.astype(np.uint32) | 1
    starts = offsets[non_empty]
    minhashes = np.zeros((len(multipliers), len(texts)), np.uint32)
    permuted = np.empty_like(shingles32)
    for row, multiplier in zip(minhashes, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(shingles32, multiplier, out=permuted), starts
        )
    buckets = mix64(np.arange(similarity.n_bands))[:, None]
    for rows in np.split(minhashes[:n_band_hashes], _ROWS_PER_BAND):
        buckets = mix64(buckets + rows)
    high, low = (
        reduce_lists(np.add, x, offsets, np.uint64).view(np.int64)
        for x in (shingles, mix64(shingles))
    )
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=to_struct_array(high=high, low=low),
        signature=pa.array(
            [
                row.tobytes()
                for row in mix64(minhashes[:signature_len].T).astype(np.uint8)
            ],
            pa.binary(),
        ),
        buckets=lists_from_offsets(
            np.arange(len(texts) + 1) * similarity.n_bands,
            buckets.T.ravel().view(np.int64),
        ),
    )


def prune(
    batch: pa.RecordBatch,
    tile_offsets: np.ndarray,
    similarity: SimilarityConfig,
    fewest_matches: list[int],
) -> Iterator[pa.RecordBatch]:
    """Prune candidate pairs by comparing signatures within each tile.

    Yields every row in a remaining pair. ``partners`` holds the set IDs of the subsequent rows it is paired with.
    """
    set_ids, components, sizes, sides, bands = (
        batch[name].to_numpy()
        for name in ("set_id", "component", "n_shingles", "side", "band")
    )
    signatures = np.frombuffer(
        b"".join(batch["signature"].to_pylist()), np.uint8
    ).reshape(len(batch), _N_BATCHES, -1)
    buckets = batch["buckets"].flatten().to_numpy().reshape(len(batch), -1)
    tile_idx = parent_indices(np.diff(tile_offsets))
    left_ends = (tile_offsets[:-1] + reduce_lists(np.add, sides == LEFT, tile_offsets))[
        tile_idx
    ]
    first_partner = np.maximum(left_ends, np.arange(len(batch)) + 1)
    n_partners = (tile_offsets[1:][tile_idx] - first_partner) * (sides != RIGHT)
    is_candidate = np.zeros(len(batch), bool)
    for chunk in slices_by_size(n_partners, _PAIRS_PER_BATCH):
        a = chunk.start + parent_indices(n_partners[chunk])
        b = concat_ranges(first_partner[chunk], n_partners[chunk])
        passes_size_filter = similarity.is_reached(
            np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        )
        keep_mask = passes_size_filter & (components[a] != components[b])
        matches = np.zeros(len(a), np.int64)
        for hash_batch, min_matches in enumerate(fewest_matches):
            a, b = a[keep_mask], b[keep_mask]
            matches = matches[keep_mask] + (
                signatures[a, hash_batch] == signatures[b, hash_batch]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
        a, b = a[keep_mask], b[keep_mask]
        # Deduplicate across bands by keeping each pair only in the first band where it collides.
        is_first_band = (buckets[a] == buckets[b]).argmax(axis=1) >= bands[a]
        a, b = a[is_first_band], b[is_first_band]
        is_candidate[a] = is_candidate[b] = True
        partners = lists_from_offsets(
            np.searchsorted(a, np.arange(chunk.start, chunk.stop + 1)), set_ids[b]
        )
        candidates = (
            batch[chunk]
            .select(["tile", "set_id", "component"])
            .append_column("partners", partners)
        )
        yield candidates.filter(is_candidate[chunk])


def confirm(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify pairs by exact Jaccard similarity and yield enough edges ``(a, b)`` to connect matching components."""
    tile_bytes = reduce_lists(
        np.add, pc.binary_length(batch["text"]).to_numpy(), tile_offsets
    )
    for chunk in slices_by_size(tile_bytes, BATCH_BYTES):
        yield _verify_candidates(
            batch[tile_offsets[chunk.start] : tile_offsets[chunk.stop]], similarity
        )


def _verify_candidates(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
    shingles = pd.factorize(shingles)[0]
    sizes = np.diff(offsets)
    set_ids, first_rows = np.unique(batch["set_id"].to_numpy(), return_index=True)
    partners = first_rows[
        np.searchsorted(set_ids, batch["partners"].flatten().to_numpy())
    ]
    partner_offsets = lengths_to_offsets(batch["partners"].value_lengths().to_numpy())
    components, nodes = np.unique(batch["component"].to_numpy(), return_inverse=True)
    in_current_set = np.zeros(len(shingles), bool)
    is_edge = np.zeros(len(partners), bool)
    for row in np.flatnonzero(np.diff(partner_offsets)):
        pairs = slice(*partner_offsets[row : row + 2])
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        partner_rows = partners[pairs]
        in_current_set[row_shingles] = True
        partner_shingles = shingles[
            concat_ranges(offsets[partner_rows], sizes[partner_rows])
        ]
        intersection = reduce_lists(
            np.add,
            in_current_set[partner_shingles],
            lengths_to_offsets(sizes[partner_rows]),
        )
        in_current_set[row_shingles] = False
        is_edge[pairs] = similarity.is_reached(
            intersection, len(row_shingles) + sizes[partner_rows] - intersection
        )
    roots = np.arange(len(components))
    union_sets(
        roots,
        nodes[parent_indices(np.diff(partner_offsets))[is_edge]],
        nodes[partners[is_edge]],
    )
    is_merged = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": components[is_merged], "b": components[roots[is_merged]]}
    )
