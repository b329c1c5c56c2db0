"""Quality rules for repetition within a document, measured with a word-level suffix array."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.columns import named_exprs
from cohortwise.llm.corpus import map_texts
from cohortwise.llm.kernels.arrays import (
    lengths_to_offsets,
    lists_from_offsets,
    mix64,
    to_struct_array,
    reduce_lists,
    run_starts,
)
from cohortwise.llm.kernels.suffix_array import find_maximal_repeats
from cohortwise.llm.kernels.words import split_on_whitespace, is_char_start

# Characters that indicate residual markup, tables or code.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    repeat_chars BIGINT, longest_repeat BIGINT, repeats ARRAY<STRUCT<start BIGINT, end BIGINT>>
"""


def apply_repetition_rules(
    docs: DataFrame,
    min_words: int = 10,
    min_repeat: int = 5,
    max_word_percent: int = 20,
    max_char_percent: int = 15,
    max_repeat: int = 100,
) -> DataFrame:
    """Compute repetition metrics and quality flags for each row independently, including duplicates and null ids.

    Words are split on ASCII whitespace and compared case-sensitively. A *repeat* is a sequence of at least
    ``min_repeat`` words that occurs more than once in the text. Occurrences may overlap, and the first is counted
    too. In addition to ``doc_id``, the result has these columns:

    - ``n_words``, ``word_chars`` and ``n_symbols`` count the words, their characters and the ``SYMBOLS``.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``repeats`` is the union of all repeats, as zero-based, end-exclusive word ranges. It covers
      ``n_repeat_words`` words with ``repeat_chars`` characters. ``longest_repeat`` is measured in words.
    - ``base_failed`` flags texts that are too short (including null or empty) or have too many repeated words.
    - ``kept`` flags texts that pass the base rules and the limits on repeated characters and the longest repeat.
    """
    metrics = docs.select(
        "doc_id",
        map_texts(
            partial(_compute_metrics, min_repeat=min_repeat), _METRICS_SCHEMA
        ).alias("measures"),
    )
    base_failed = (
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_word_percent} * n_words"
    )
    within_limits = f"100 * repeat_chars <= {max_char_percent} * word_chars AND longest_repeat <= {max_repeat}"
    flag_cols = named_exprs(
        base_failed=base_failed, kept=f"NOT ({base_failed}) AND {within_limits}"
    )
    return metrics.select("doc_id", "measures.*").select("*", *flag_cols)


def _compute_metrics(texts: pa.Array, min_repeat: int) -> pa.Array:
    words = split_on_whitespace(texts)
    text_indices = words.owners
    continuations = np.searchsorted(
        words.ends, np.flatnonzero(~is_char_start(words.data))
    )
    char_offsets = lengths_to_offsets(
        words.ends
        - words.starts
        - np.bincount(continuations, minlength=len(text_indices))
    )

    # Salt the word hashes per text, so one suffix array covers the batch and no repeat spans two texts.
    starts, ends = find_maximal_repeats(
        words.hashes + mix64(np.arange(len(texts)))[text_indices], min_repeat
    )
    is_span_start = run_starts(text_indices[starts]) | (starts > np.roll(ends, 1))
    span_starts = starts[is_span_start]
    span_ends = ends[np.roll(is_span_start, -1)]
    span_offsets = np.searchsorted(span_starts, words.bounds)

    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(char_offsets[words.bounds]),
        n_symbols=[len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        n_dup_lines=[_count_duplicate_lines(text) for text in encoded],
        n_repeat_words=reduce_lists(np.add, span_ends - span_starts, span_offsets),
        repeat_chars=reduce_lists(
            np.add, char_offsets[span_ends] - char_offsets[span_starts], span_offsets
        ),
        longest_repeat=reduce_lists(
            np.maximum, ends - starts, np.searchsorted(starts, words.bounds)
        ),
        repeats=lists_from_offsets(
            span_offsets,
            to_struct_array(
                start=span_starts - words.bounds[text_indices[span_starts]],
                end=span_ends - words.bounds[text_indices[span_starts]],
            ),
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
