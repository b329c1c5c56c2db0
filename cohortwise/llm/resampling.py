"""Select documents that resemble a target by importance resampling (Xie, Santurkar, Ma and Liang, 2023)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from cohortwise.functions.columns import double, named_exprs, uniform
from cohortwise.llm.corpus import DOC_SORT_KEY, VALID_TEXT, map_texts
from cohortwise.llm.kernels.arrays import to_struct_array, reduce_lists
from cohortwise.llm.kernels.words import (
    Words,
    hash_windows,
    batch_slices,
    extract_words_and_symbols,
)
from cohortwise.operators.ranking import value_at_rank
from cohortwise.storage import store


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = 10_000,
    max_target_docs: int = 200_000,
) -> np.ndarray:
    """Estimate the target-to-raw log probability ratio for each bucket of hashed unigrams and bigrams.

    The raw model is fitted on all of ``docs``. The target model is fitted on documents whose ``doc_id`` is in
    ``target_ids``, limited to the ``max_target_docs`` ids with the lowest hash. It is smoothed towards the raw model,
    so a bucket without evidence has a ratio of 1. If the target is empty, every ratio is 1.
    """
    targets = (
        target_ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_target_docs)
    )
    flagged = docs.select("doc_id", "text").join(
        broadcast(targets.withColumn("listed", lit(1))), "doc_id", "left"
    )
    bucket_counts = (
        flagged.select(*named_exprs(text=VALID_TEXT, is_target="listed IS NOT NULL"))
        .mapInArrow(
            lambda batches: _count_ngrams(batches, n_buckets),
            "bucket BIGINT, raw BIGINT, target BIGINT",
        )
        .groupBy("bucket")
        .agg(*named_exprs(raw="sum(raw)", target="sum(target)"))
        .toArrow()
    )
    buckets = bucket_counts["bucket"].to_numpy()
    raw, target = (
        np.bincount(buckets, bucket_counts[name].to_numpy(), n_buckets)
        for name in ("raw", "target")
    )
    raw_probs = (raw + 1) / (raw.sum() + n_buckets)
    target_probs = (target + n_buckets * raw_probs) / (target.sum() + n_buckets)
    return np.log(target_probs / raw_probs)


def importance_resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Compute importance weights and flag a weighted sample of ``share`` of the rows, drawn without replacement.

    ``log_weight`` is the sum of the log ratios of a text's ``n_ngrams`` n-grams, or 0 for null or empty text.
    ``sampling_key`` adds Gumbel noise to it, and rows with the highest keys are flagged as ``kept``. The noise is
    derived from a hash of the seed and the id (or the text if the id is null), so duplicate rows tie. All rows tied
    at the threshold are kept. The threshold is found by rank selection, which avoids a full sort.
    """
    if not 0 <= share <= 1:
        raise ValueError("The share must lie between 0 and 1.")
    weights = map_texts(
        lambda texts: _compute_log_weights(texts, log_ratios),
        "n_ngrams BIGINT, log_weight DOUBLE",
    )
    gumbel = f"-ln(-ln(greatest({uniform(str(int(seed)), DOC_SORT_KEY)}, 1e-300)))"
    weighted = docs.select(
        "doc_id", *named_exprs(noise=gumbel), weights.alias("weighed")
    )
    keyed = store(
        weighted.selectExpr(
            "doc_id", "weighed.*", "weighed.log_weight + noise AS sampling_key"
        )
    )
    n_rows = keyed.count()
    n_kept = round(share * n_rows)
    is_kept = (
        f"sampling_key >= {double(value_at_rank(keyed, 'sampling_key', n_rows - n_kept))}"
        if n_kept
        else "false"
    )
    return keyed.select("*", *named_exprs(kept=is_kept))


def _ngram_buckets(words: Words, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's unigram and bigram bucket. A text's last word gets sentinel bigram bucket ``n_buckets``."""
    unigrams, bigrams = (
        ((hashes >> 32) * n_buckets >> 32).view(np.int64)
        for hashes in (words.hashes, hash_windows(words.hashes, 2))
    )
    bigrams[words.bounds[1:][words.counts > 0] - 1] = n_buckets
    return unigrams, bigrams


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, n_buckets + 1), np.int64)
    for batch in batches:
        for row_slice in batch_slices(batch["text"]):
            words = extract_words_and_symbols(batch["text"][row_slice])
            in_target = np.repeat(
                batch["is_target"][row_slice].to_numpy(zero_copy_only=False),
                words.counts,
            )
            for buckets in _ngram_buckets(words, n_buckets):
                raw_counts += np.bincount(buckets, minlength=n_buckets + 1)
                target_counts += np.bincount(
                    buckets[in_target], minlength=n_buckets + 1
                )
    nonzero = np.flatnonzero(raw_counts[:n_buckets])
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": raw_counts[nonzero],
            "target": target_counts[nonzero],
        }
    )


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    words = extract_words_and_symbols(texts)
    word_scores = sum(
        np.append(log_ratios, 0).take(buckets)
        for buckets in _ngram_buckets(words, len(log_ratios))
    )
    log_weight = reduce_lists(np.add, word_scores, words.bounds, np.float64)
    return to_struct_array(
        n_ngrams=np.maximum(2 * words.counts - 1, 0), log_weight=log_weight
    )
