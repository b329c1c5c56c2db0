"""Content-defined chunking: split texts at boundaries that depend only on the surrounding bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortwise.llm.kernels.arrays import mix64, concat_ranges
from cohortwise.llm.kernels.words import hash_spans, is_space, pack_texts, is_char_start

# The gear hash shifts by one bit per byte, so a 16-bit hash depends on the last 16 bytes.
GEAR_BYTES = 16


@dataclass(frozen=True)
class Chunks:
    """The chunks of a batch of texts, stored as spans of ``data``. Text ``i`` starts at ``text_starts[i]``."""

    data: np.ndarray
    text_starts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + gear[byte]`` at every byte, doubling the window width on each pass."""
    hashes = mix64(np.arange(256)).astype(np.uint16).take(data)
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunk_texts(texts: pa.Array, max_bytes: int) -> Chunks:
    """Split texts wherever the gear hash is the minimum of some window of ``max_bytes`` bytes.

    Unlike a bitmask test on the hash, winnowing (Schleimer, Wilkerson and Aiken, 2003) bounds the chunk size
    without making a boundary depend on the previous one. Chunks average half the window size. Word starts are
    preferred as boundaries, and multi-byte characters are never split.
    """
    data, text_starts = pack_texts(texts, gap=GEAR_BYTES)
    space_mask = is_space(data)
    penalty = (space_mask | ~np.roll(space_mask, 1)).view(np.uint8) + ~is_char_start(
        data
    )
    cost = (penalty.astype(np.int32) << GEAR_BYTES) | gear_hashes(data)
    # Gaps get the lowest cost, so windows extending past a text select them and adjacent texts cannot affect its chunks.
    gap_indices = concat_ranges(
        text_starts - GEAR_BYTES, np.full(len(text_starts), GEAR_BYTES)
    )
    cost[gap_indices] = cost[text_starts[-1] :] = -1
    window_minima = _sliding_reduce(
        np.minimum, np.pad(cost, max_bytes - 1, constant_values=-1), max_bytes
    )
    is_boundary = cost == _sliding_reduce(np.maximum, window_minima, max_bytes)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    in_text = np.flatnonzero(cost[boundaries] >= 0)
    starts = boundaries[in_text]
    ends = boundaries[in_text + 1]
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    return Chunks(
        data, text_starts, text_indices, starts, ends, hash_spans(data, starts, ends)
    )


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum over each sliding window of the given width."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values
