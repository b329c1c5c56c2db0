"""Remove passages that occurred earlier in the corpus, found by the digests of content-defined chunks."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from cohortwise.functions.columns import named_exprs
from cohortwise.llm.corpus import DOC_SORT_KEY, map_texts
from cohortwise.llm.kernels.arrays import (
    lengths_to_offsets,
    lists_from_offsets,
    mix64,
    parent_indices,
    to_struct_array,
    reduce_lists,
    run_starts,
)
from cohortwise.llm.kernels.chunking import chunk_texts
from cohortwise.llm.kernels.words import is_char_start
from cohortwise.storage import scratch_tables, store

_RESULT_SCHEMA = "text STRING, n_chunks BIGINT, n_removed_chars BIGINT, removed ARRAY<STRUCT<start BIGINT, end BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, max_chunk_bytes: int = 64
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, the remaining ``text``, and what was taken out of it.

    A chunk is a repeat if an earlier document holds it, or the same text further up. Runs of repeated chunks with
    ``min_bytes`` or more are removed, so the first occurrence of a passage stays and common phrases are left alone.
    Cuts depend only on nearby bytes: wherever a passage is inserted, all of it but at most ``2 * max_chunk_bytes
    + 16`` bytes at its ends is cut alike. By default, then, every repeated passage of 244 bytes is found.

    ``removed`` lists ranges of characters of the original, from 0 and with the end excluded; ``n_removed_chars``
    is their total and ``n_chunks`` the text's number of chunks. A null text stays null. Rows that share an id are
    one document, so neither is earlier than the other.
    """
    if max_chunk_bytes < 4:
        raise ValueError(
            "A chunk must be able to hold any one character, which takes four bytes."
        )
    digests = map_texts(
        partial(_distinct_digests, max_chunk_bytes=max_chunk_bytes), "ARRAY<BIGINT>"
    )
    # Repeats are listed per text, not per id, so a list stays short however many rows share an id.
    keys = {"place": DOC_SORT_KEY, "text_hash": "hash(text)"}
    chunks = docs.select(*named_exprs(**keys), digests.alias("all")).select(
        *keys, explode("all").alias("digest")
    )
    owners = chunks.groupBy("digest").agg(
        *named_exprs(first="min(place)", last="max(place)")
    )
    with scratch_tables(docs.sparkSession) as save:
        # Joined with a saved table, the rows of a chunk that very many documents share can be split between tasks.
        later = chunks.join(
            save(owners.where("first < last").drop("last")), "digest"
        ).where("place > first")
        repeats = store(
            later.groupBy(*keys).agg(*named_exprs(repeats="collect_set(digest)"))
        )
    cleaned = map_texts(
        partial(
            _remove_repeated_chunks,
            min_bytes=min_bytes,
            max_chunk_bytes=max_chunk_bytes,
        ),
        _RESULT_SCHEMA,
        "repeats",
    )
    marked = docs.select("doc_id", "text", *named_exprs(**keys)).join(
        repeats, list(keys), "left"
    )
    return marked.select("doc_id", cleaned.alias("cleaned")).select(
        "doc_id", "cleaned.*"
    )


def _distinct_digests(texts: pa.Array, max_chunk_bytes: int) -> pa.Array:
    chunks = chunk_texts(texts, max_chunk_bytes)
    is_first = ~pd.Index(chunks.digests + mix64(chunks.owners)).duplicated()
    bounds = np.searchsorted(chunks.starts[is_first], chunks.text_starts)
    return lists_from_offsets(bounds, chunks.digests[is_first].view(np.int64))


def _remove_repeated_chunks(
    texts: pa.Array, repeats: pa.Array, min_bytes: int, max_chunk_bytes: int
) -> pa.Array:
    chunks = chunk_texts(texts, max_chunk_bytes)
    listed_for = parent_indices(repeats.value_lengths().fill_null(0).to_numpy())
    seen = repeats.flatten().to_numpy().view(np.uint64) + mix64(listed_for)
    is_repeat = pd.Index(
        np.concatenate([seen, chunks.digests + mix64(chunks.owners)])
    ).duplicated()[len(seen) :]

    opens_run = run_starts(is_repeat) | run_starts(chunks.owners)
    starts = chunks.starts[opens_run]
    ends = chunks.ends[np.roll(opens_run, -1)]
    goes = is_repeat[opens_run] & (ends - starts >= min_bytes)
    runs = np.searchsorted(starts, chunks.text_starts)

    n_kept = (ends - starts) * ~goes
    remaining = pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(lengths_to_offsets(n_kept)[runs].astype(np.int32)),
        pa.py_buffer(
            b"".join(
                chunks.data[start:end] for start, end in zip(starts[~goes], ends[~goes])
            )
        ),
        texts.is_valid().buffers()[1],
    )
    continuations = np.flatnonzero(~is_char_start(chunks.data))
    origin, first, last = (
        places[goes] - np.searchsorted(continuations, places[goes])
        for places in (chunks.text_starts[chunks.owners[opens_run]], starts, ends)
    )
    spans = lengths_to_offsets(goes)[runs]
    return to_struct_array(
        text=remaining,
        n_chunks=np.bincount(chunks.owners, minlength=len(texts)),
        n_removed_chars=reduce_lists(np.add, last - first, spans),
        removed=lists_from_offsets(
            spans, to_struct_array(start=first - origin, end=last - origin)
        ),
    )
