"""Word-based language identification with character n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from cohortwise.functions.columns import named_exprs
from cohortwise.llm.corpus import (
    VALID_TEXT,
    PortableValue,
    map_texts,
    unused_column_name,
)
from cohortwise.llm.kernels.arrays import (
    mix64,
    parent_indices,
    to_struct_array,
    reduce_lists,
)
from cohortwise.llm.kernels.words import (
    BATCH_BYTES,
    decode_code_points,
    factorize,
    hash_windows,
    pack_texts,
    batch_slices,
    extract_normalized_words,
    split_on_whitespace,
)
from cohortwise.operators.joins import join_lookup
from cohortwise.storage import scratch_tables

UNDETERMINED = "und"
_WHOLE_WORD = 0


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of hashed words and n-grams, with one row per language and one column per feature."""

    languages: list[str]
    features: pd.Index
    log_frequencies: np.ndarray
    longest_ngram: int


def fit_language_model(
    labelled_df: DataFrame, longest_ngram: int = 4, model_cells: int = 2_000_000
) -> LanguageModel:
    """Fit a model from the word and character n-gram counts of every ``text`` with a non-null ``lang``.

    The input is not sampled. The model keeps the features with the highest relative frequency in their language,
    up to ``model_cells`` feature-language pairs, which bounds the data collected and broadcast. A feature missing
    from a language is assigned a frequency slightly below that of the rarest retained feature.
    """
    texts_df = labelled_df.where("lang IS NOT NULL").select(
        *named_exprs(lang="string(lang)", text=VALID_TEXT)
    )
    with scratch_tables(labelled_df.sparkSession) as materialize:
        counts_df = materialize(
            texts_df.mapInArrow(_count_words, "lang STRING, word STRING, n BIGINT")
            .groupBy("lang", "word")
            .agg(*named_exprs(n="sum(n)"))
            .mapInArrow(
                lambda batches: _count_features(batches, longest_ngram),
                "lang STRING, size INT, key LONG, n LONG",
            )
            .groupBy("lang", "size", "key")
            .agg(*named_exprs(n="sum(n)"))
        )
        totals_df = materialize(
            counts_df.groupBy("lang", "size").agg(*named_exprs(total="sum(n)"))
        )
        word_totals = sorted(
            totals_df.where(f"size = {_WHOLE_WORD}").collect(),
            key=lambda row: (-row.total, row.lang),
        )
        languages = [row.lang for row in word_totals]
        log_freq_df = join_lookup(counts_df, totals_df, ["lang", "size"]).selectExpr(
            "lang", "key", "float(ln(n / total)) AS log"
        )
        top_features = _most_frequent(
            log_freq_df, model_cells // max(len(languages), 1)
        ).toArrow()
    keys, feature_idx = np.unique(
        top_features["key"].to_numpy().view(np.uint64), return_inverse=True
    )
    log_freqs = top_features["log"].to_numpy()
    matrix = np.full(
        (len(languages), len(keys)), log_freqs.min(initial=0) - 1, np.float32
    )
    matrix[
        pc.index_in(top_features["lang"], pa.array(languages, pa.string())).to_numpy(),
        feature_idx,
    ] = log_freqs
    return LanguageModel(languages, pd.Index(keys), matrix, longest_ngram)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    The output has one row per input row, including rows with a duplicate or null ``doc_id``.

    A known word adds its log frequency to each language. An out-of-vocabulary word backs off to the mean over its
    longest known n-grams. The score is the top language's posterior probability times the fraction of words with a
    known feature, so text in an unknown script scores 0. Ties go to the language with more training text.

    Text without letters is labelled ``und`` with score 0 and rejected. A model with no languages labels every text
    ``und`` and accepts those with letters, since it has no evidence for rejecting them.
    """
    return docs.select(
        "doc_id", _prediction_column(docs, model, min_score).alias("found")
    ).select("doc_id", "found.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts."""
    pred_col = unused_column_name(docs, "found")
    return (
        docs.withColumn(pred_col, _prediction_column(docs, model, min_score))
        .where(f"{pred_col}.accepted")
        .drop(pred_col)
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(PortableValue(model))
    schema = "lang_pred STRING, score DOUBLE, accepted BOOLEAN"
    return map_texts(
        lambda texts: _predict(broadcast_model.value, texts, min_score), schema
    )


def _most_frequent(log_freq_df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` of the most frequent features, using a cutoff from a few hundred histogram bins."""
    freq_bin = floor(-16 * col("log"))
    histogram = sorted(log_freq_df.groupBy(freq_bin).count().collect())
    cutoff_idx = np.searchsorted(
        np.cumsum([count for _, count in histogram]), max_rows, side="right"
    )
    return (
        log_freq_df
        if cutoff_idx == len(histogram)
        else log_freq_df.where(freq_bin < histogram[cutoff_idx][0])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch_slices(batch["text"], 4 * BATCH_BYTES):
            languages = batch["lang"][chunk]
            words = extract_normalized_words(batch["text"][chunk], with_digits=False)
            text_idx = words.owners
            unique_idx, codes = factorize(
                words.hashes + _language_hashes(languages)[text_idx]
            )
            vocab = words.spelled(unique_idx).cast(pa.string())
            yield pa.record_batch(
                {
                    "lang": languages.take(text_idx[unique_idx]),
                    "word": vocab,
                    "n": np.bincount(codes),
                }
            )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.concat_batches, batched(batches, 8)):
        lang_hashes = _language_hashes(batch["lang"])
        counts = batch["n"].to_numpy()
        for size in range(longest_ngram + 1):
            if size == _WHOLE_WORD:
                keys = split_on_whitespace(batch["word"]).hashes
                word_idx = np.arange(len(batch))
            else:
                keys, word_idx = _hash_char_ngrams(batch["word"], size)
            unique_idx, codes = factorize(keys + lang_hashes[word_idx])
            yield pa.record_batch(
                {
                    "lang": batch["lang"].take(word_idx[unique_idx]),
                    "size": np.full(len(unique_idx), size, np.int32),
                    "key": keys[unique_idx].view(np.int64),
                    "n": np.bincount(codes, counts[word_idx]).astype(np.int64),
                }
            )


def _language_hashes(languages: pa.Array) -> np.ndarray:
    return mix64(languages.dictionary_encode().indices.to_numpy())


def _hash_char_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and their source word indices, padding each word with a space on both sides."""
    data, offsets = pack_texts(words, gap=2)
    code_points = decode_code_points(data[1 : offsets[-1] - 1])
    lengths = pc.utf8_length(words).to_numpy() + 2
    word_idx = parent_indices(lengths)
    is_valid = (
        np.arange(len(code_points)) + size <= np.cumsum(lengths)[word_idx]
        if size > 1
        else code_points != ord(" ")
    )
    return hash_windows(code_points, size)[is_valid], word_idx[is_valid]


def _word_features(
    model: LanguageModel, hashes: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired word and feature indices. Out-of-vocabulary words back off to their longest known n-grams."""
    feature_idx = model.features.get_indexer(hashes)
    matches = [(np.flatnonzero(feature_idx >= 0), feature_idx[feature_idx >= 0])]
    oov_idx = np.flatnonzero(feature_idx < 0)
    for size in range(model.longest_ngram, 0, -1):
        keys, word_idx = _hash_char_ngrams(words.take(oov_idx), size)
        feature_idx = model.features.get_indexer(keys)
        matches.append(
            (oov_idx[word_idx[feature_idx >= 0]], feature_idx[feature_idx >= 0])
        )
        oov_idx = np.delete(oov_idx, word_idx[feature_idx >= 0])
    return tuple(map(np.concatenate, zip(*matches)))


def _predict(model: LanguageModel, texts: pa.Array, min_score: float) -> pa.Array:
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if not model.languages:
        return to_struct_array(
            lang_pred=[UNDETERMINED] * len(texts),
            score=np.zeros(len(texts)),
            accepted=has_letter,
        )
    words = extract_normalized_words(texts, with_digits=False)
    unique_idx, codes = factorize(words.hashes)
    word_idx, feature_idx = _word_features(
        model, words.hashes[unique_idx], words.spelled(unique_idx)
    )
    n_features = np.bincount(word_idx, minlength=len(unique_idx))
    log_likelihoods = np.empty((len(model.languages), len(texts)))
    for lang_idx, log_freqs in enumerate(model.log_frequencies):
        word_scores = np.bincount(
            word_idx, log_freqs[feature_idx], len(unique_idx)
        ) / np.maximum(n_features, 1)
        log_likelihoods[lang_idx] = reduce_lists(
            np.add, word_scores[codes], words.bounds, np.float64
        )
    coverage = reduce_lists(np.add, (n_features > 0)[codes], words.bounds) / np.maximum(
        words.counts, 1
    )
    score = (
        has_letter
        * coverage
        / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(axis=0)
    )
    lang_pred = pa.array([UNDETERMINED, *model.languages]).take(
        has_letter * (1 + log_likelihoods.argmax(axis=0))
    )
    return to_struct_array(
        lang_pred=lang_pred, score=score, accepted=has_letter & (score >= min_score)
    )
