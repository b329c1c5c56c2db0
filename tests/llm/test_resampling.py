import math
from collections import Counter

import numpy as np
import pytest

from cohortwise.llm.resampling import fit_log_ratios, importance_resample
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def test_importance_weights_match_ngram_likelihood_ratio(spark):
    texts = ["a b a c", "a a b", "d! d! c", "b"]
    n_buckets = 1 << 16
    ngrams = [
        [*words, *zip(words, words[1:])]
        for words in (text.replace("!", " !").split() for text in texts)
    ]
    raw_counts = Counter(sum(ngrams, []))
    target_counts = Counter(ngrams[0] + ngrams[1])

    def compute_log_ratio(ngram) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        return math.log(
            (target_counts[ngram] + n_buckets * raw_prob)
            / (target_counts.total() + n_buckets)
            / raw_prob
        )

    docs = make_documents(spark, enumerate(texts))
    weighted_rows = importance_resample(
        docs, fit_log_ratios(docs, docs.filter("doc_id < 2"), n_buckets), 1
    ).collect()
    for row in weighted_rows:
        assert row.kept and row.n_ngrams == len(ngrams[row.doc_id])
        assert row.log_weight == pytest.approx(
            sum(map(compute_log_ratio, ngrams[row.doc_id]))
        )


def test_samples_unlabelled_documents_similar_to_target(spark):
    docs = make_documents(
        spark,
        [
            (n, generate_text(n, 300).replace(" ", " " if n % 4 else " | "))
            for n in range(400)
        ],
    )
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id % 4 = 1"), max_target_docs=80)
    sampled_rows = importance_resample(docs, log_ratios, 0.75).filter("kept").collect()
    assert {row.doc_id for row in sampled_rows} == {n for n in range(400) if n % 4}


def test_sampling_follows_weights_and_is_deterministic_for_a_given_seed(spark):
    docs = make_documents(spark, [(n, "word" if n % 2 else "") for n in range(40_000)])

    def sample_doc_ids(df, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in importance_resample(df, np.log([3.0]), 0.02, seed)
            .filter("kept")
            .collect()
        }

    sampled_ids = sample_doc_ids(docs, 0)
    assert len(sampled_ids) == 800 and sum(
        n % 2 for n in sampled_ids
    ) / 800 == pytest.approx(0.75, abs=0.05)
    assert (
        sample_doc_ids(docs.repartition(7), 0) == sampled_ids != sample_doc_ids(docs, 1)
    )


def test_handles_edge_case_rows_and_empty_target(spark):
    docs = make_edge_case_documents(spark)
    assert fit_log_ratios(docs, make_documents(spark, [])) == pytest.approx(0)
    rows = importance_resample(
        docs, fit_log_ratios(docs, docs.filter("lang = 'north'")), 0.5
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        math.isfinite(row.sampling_key) for row in rows
    )
    cutoff_key = sorted((row.sampling_key for row in rows), reverse=True)[
        len(rows) // 2 - 1
    ]
    assert all(row.kept == (row.sampling_key >= cutoff_key) for row in rows)
    assert not importance_resample(docs, np.zeros(1), 0).filter("kept").count()
