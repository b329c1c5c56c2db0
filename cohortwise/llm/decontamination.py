"""Detect benchmark items in documents to keep evaluation data from leaking into the training set."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from cohortwise.functions.columns import named_exprs
from cohortwise.llm.corpus import (
    ROW_KEY,
    VALID_TEXT,
    PortableValue,
    map_texts,
    unused_column_name,
)
from cohortwise.llm.kernels.arrays import mix64
from cohortwise.llm.kernels.simhash import MAX_WEIGHT, ItemIndex, WordWeights
from cohortwise.llm.kernels.words import (
    factorize,
    batch_slices,
    extract_normalized_words,
)
from cohortwise.operators.joins import join_lookup
from cohortwise.storage import materialize, store

# Approximate item and byte limits per broadcast index. Larger benchmarks are split into blocks, matched separately.
BLOCK_ITEMS = 10_000
BLOCK_BYTES = 4 << 20

_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<item_id BIGINT, similarity DOUBLE, start BIGINT, end BIGINT>>"
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    radius: int = 11,
    shingle_words: int = 3,
) -> DataFrame:
    """Return one row per matching pair of ``docs`` row and ``benchmark`` item (``item_id``, ``text``).

    Texts are normalised to lowercase alphanumeric words. A window of roughly the item's length slides over the
    document one word at a time. Any window whose 64-bit SimHash is within Hamming distance ``radius`` of the
    item's is a candidate, which covers all exact copies and nearly all copies with one or two words changed. A
    candidate matches if its weighted Jaccard similarity to the item, over shingles, is at least ``min_similarity``.
    Words shared by many items are down-weighted. The cost per window drops sharply at radius 7 and again at 3.

    The result has ``doc_id``, ``row_key``, ``item_id``, the highest ``similarity``, and that match's word offsets
    ``start`` and ``end``. Items shorter than one shingle never match, items are deduplicated,
    and null IDs on either side are preserved.
    """
    sc = docs.sparkSession.sparkContext
    items = materialize(
        benchmark.select(
            *named_exprs(item_id="bigint(item_id)", text=VALID_TEXT)
        ).distinct()
    )
    n_items, n_bytes = items.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    word_weights = _compute_word_weights(items, n_items)
    n_blocks = max(
        math.ceil(n_items / BLOCK_ITEMS), math.ceil(n_bytes / BLOCK_BYTES), 1
    )

    def match_block(block_id: int) -> DataFrame:
        block_items = items.where(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).toArrow()
        ids, texts = (column.combine_chunks() for column in block_items.columns)
        index = sc.broadcast(
            PortableValue(ItemIndex(ids, texts, word_weights, radius, shingle_words))
        )
        matches = map_texts(
            lambda batch: index.value.matches(batch, min_similarity), _MATCHES_SCHEMA
        )
        matches_df = docs.select(
            "doc_id", *named_exprs(row_key=ROW_KEY), matches.alias("matches")
        )
        return matches_df.select("doc_id", "row_key", inline("matches"))

    return reduce(DataFrame.union, map(match_block, range(n_blocks)))


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, matched ``item_ids`` and highest ``similarity``."""
    matches_df = find_benchmark_items(docs, benchmark, **options)
    agg_exprs = named_exprs(
        contaminated="count(similarity) > 0",
        item_ids="sort_array(collect_set(item_id))",
        similarity="coalesce(max(similarity), 0D)",
    )
    return (
        docs.select("doc_id")
        .unionByName(matches_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` matches to any benchmark item."""
    join_key = unused_column_name(docs, "row_key")
    contaminated_keys = store(
        find_benchmark_items(docs, benchmark, **options)
        .selectExpr(f"row_key AS {join_key}")
        .distinct()
    )
    return join_lookup(
        docs.withColumn(join_key, expr(ROW_KEY)), contaminated_keys, [join_key], "anti"
    ).drop(join_key)


def _compute_word_weights(items: DataFrame, n_items: int) -> WordWeights:
    """Compute IDF word weights as ``1 + floor(log2(n_items / document frequency))``, capped at ``MAX_WEIGHT``.

    Only words below the maximum weight are stored. Each appears in more than 1 in 128 items, so their count
    scales with the mean item length rather than with the size of the benchmark.
    """
    max_weight = min(max(n_items.bit_length(), 1), MAX_WEIGHT)
    frequent_words = (
        items.mapInArrow(_distinct_words, "word BIGINT")
        .groupBy("word")
        .agg(*named_exprs(weight=f"length(bin({n_items} DIV count(*)))"))
        .where(f"weight < {max_weight}")
        .toArrow()
    )
    weights = np.append(frequent_words["weight"].to_numpy(), max_weight).astype(
        np.int64
    )
    return WordWeights(
        pd.Index(frequent_words["word"].to_numpy().view(np.uint64)), weights
    )


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch_slices(batch["text"]):
            words = extract_normalized_words(batch["text"][rows], with_digits=True)
            unique_indices, _ = factorize(words.hashes + mix64(words.owners))
            yield pa.record_batch({"word": words.hashes[unique_indices].view(np.int64)})
