"""Run the corpus operators with production settings on the ``documents``, ``benchmark`` and ``labels`` tables."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortwise.llm.decontamination import contamination_report
from cohortwise.llm.language import identify_languages, fit_language_model
from cohortwise.llm.licenses import license_report
from cohortwise.llm.lines import remove_repeated_lines
from cohortwise.llm.mixing import mix_sources
from cohortwise.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from cohortwise.llm.repetition import apply_repetition_rules
from cohortwise.llm.resampling import fit_log_ratios, importance_resample
from cohortwise.llm.substrings import remove_repeated_passages
from cohortwise.llm.token_store import (
    read_token_store,
    read_stored_keys,
    write_token_store,
)
from cohortwise.sources.warehouse import read_table
from cohortwise.storage import fresh_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

_IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT ({_IS_HELD_OUT})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score", "accepted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same size, with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses whose notices appear in each document."""
    return license_report(read_table(spark, data_dir, "documents"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    results = apply_repetition_rules(read_table(spark, data_dir, "documents"))
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *base_metrics, "base_failed", "kept", "repeat_chars", "longest_repeat"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, flagging uncontaminated documents as ``kept``."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr("*", "NOT contaminated AS kept")


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line in the corpus, exactly or within one word edit."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr("*", "size(removed_lines) AS n_removed_lines")


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled high quality, and whether it is sampled.

    The sampling fraction is the fraction of labelled documents that are high quality. With no labels, all are kept.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    [fraction] = labels.selectExpr("coalesce(avg(int(quality = 1)), 1D)").first()
    return importance_resample(
        docs, fit_log_ratios(docs, labels.filter("quality = 1")), fraction
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to a token store in ``doc_id`` order, then read each one back and return its checksum."""
    return stored_token_checksums(
        read_table(spark, data_dir, "documents"), ["doc_id"], output
    )


def stored_token_checksums(
    docs: DataFrame,
    order_by: Sequence[str],
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, read each document back through the index, and return its offset, token count and CRC-32.

    The tokenizer is loaded from the local directory ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).absolute()
    token_store = write_token_store(
        docs,
        output or fresh_folder(spark, "tokens"),
        f"file:{tokenizer_path}",
        END_ID,
        order_by,
    )
    stored_tokens = read_token_store(read_stored_keys(spark, token_store), token_store)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "copy"
    )
