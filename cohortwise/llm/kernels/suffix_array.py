"""Suffix array construction by prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes."""

import numpy as np

from cohortwise.llm.kernels.arrays import run_starts


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with its predecessor."""
    n = len(symbols)
    suffix_array = np.arange(n)
    tied = np.arange(n, dtype=np.int32)
    keys = symbols
    ranks = np.full(n + 1, -1, np.int32)
    levels = []
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][order]
        is_first = run_starts(keys[order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_first)
        prefix_len = 1 << len(levels)
        levels.append((prefix_len, tied[~is_first], ranks.copy()))
        still_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * np.int64(n + 1) + ranks[suffixes + prefix_len]
    lcp = np.zeros(n, np.int64)
    for prefix_len, idx, ranks in reversed(levels):
        matched_len = lcp[idx]
        lcp[idx] += prefix_len * (
            ranks[suffix_array[idx] + matched_len]
            == ranks[suffix_array[idx - 1] + matched_len]
        )
    return suffix_array, lcp


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of every repeated span not contained in a longer one, in ascending order.

    Adjacent suffix array entries that share a prefix of at least ``min_length`` symbols form an LCP interval.
    The innermost interval containing a suffix gives the longest repeat starting at that position.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(repeat_lengths >= min_length)
    ends = starts + repeat_lengths[starts]
    is_maximal = run_starts(ends)
    return starts[is_maximal], ends[is_maximal]
