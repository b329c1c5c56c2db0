import math
from collections import Counter
from itertools import accumulate, count, pairwise, product

import pytest

from cohortwise.functions.frames import create_small_df
from cohortwise.llm import mixing
from cohortwise.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    with_mixed_order,
)
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 6_400 + ["books"] * 400 + [None] * 100
    return make_documents(
        spark,
        [(doc_id, "ten bytes.", None, source) for doc_id, source in enumerate(sources)],
    )


def test_poisson_quantile_matches_reference_inverse_cdf(spark):
    def compute_quantile(rate: float, level: float) -> int:
        pmf = (
            (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
            if rate
            else [1]
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > level)

    cases = list(
        product([0.0, 1e-6, 0.3, 1.0, 7.5, 90.0, 5e3], [1e-9, 0.2, 0.5, 0.9, 0.99999])
    )
    actual = (
        create_small_df(spark, cases, "rate DOUBLE, level DOUBLE")
        .select(poisson_quantile("rate", "level"))
        .collect()
    )
    assert [row[0] for row in actual] == [compute_quantile(*case) for case in cases]


def test_source_proportions_match_target_weights(corpus):
    mixed_rows = mix_sources(
        corpus, {"web": 1, "books": 2, None: 1, "absent": 5}, volume=2
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 3_450, "books": 6_900, None: 3_450}, rel=0.06
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row["copy"]) for row in mixed_rows} == {
        (doc_id, n) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }
    assert (
        sum(
            previous.doc_id == current.doc_id
            for previous, current in pairwise(mixed_rows)
        )
        < 50
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(corpus):
    shares = {row.source: row.share for row in compute_sampling_rates(corpus).collect()}
    assert shares == pytest.approx({"web": 8 / 11, "books": 2 / 11, None: 1 / 11})


def test_rows_and_order_are_deterministic_for_a_given_seed(
    corpus, configure, monkeypatch
):
    def collect_mixed_keys(docs, seed=0):
        return (
            mix_sources(docs, {"books": 1}, seed=seed)
            .select("doc_id", "copy")
            .collect()
        )

    expected = collect_mixed_keys(corpus)
    assert collect_mixed_keys(corpus, seed=1) != expected
    configure("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(mixing, "COPIES_PER_BLOCK", 4)
    assert collect_mixed_keys(corpus.repartition(5)) == expected
    restored_df = with_mixed_order(
        mix_sources(corpus, {"books": 1}, copy_column=None).repartition(4)
    )
    assert [row.doc_id for row in restored_df.orderBy("mixed_order").collect()] == [
        row.doc_id for row in expected
    ]


@pytest.mark.parametrize(
    "text, lang",
    [("text", "lang"), ("lpad(id, 10, '.')", "lang"), ("text", "string(id)")],
)
def test_skewed_doc_id_keeps_target_share_and_is_spread_across_partitions(
    spark, text, lang
):
    base_df = spark.range(9_000).selectExpr(
        "id", "'ten bytes.' AS text", "'north' AS lang"
    )
    skew_exprs = (
        "if(id < 3000, 0, id) AS doc_id",
        "if(id < 3000, 'crowd', 'web') AS source",
    )
    mixed_df = mix_sources(
        base_df.selectExpr(*skew_exprs, f"{text} AS text", f"{lang} AS lang"),
        {"crowd": 1, "web": 1},
    )
    mixed_rows = mixed_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"crowd": 4_500, "web": 4_500}, rel=0.06
    )
    assert max(Counter(row.task for row in mixed_rows).values()) < 0.15 * len(
        mixed_rows
    )
    assert len({(row.doc_id, row.text, row["copy"]) for row in mixed_rows}) == len(
        mixed_rows
    )
    restored_rows = with_mixed_order(mixed_df).orderBy("mixed_order").collect()
    assert [(row.doc_id, row.text) for row in restored_rows] == [
        (row.doc_id, row.text) for row in mixed_rows
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = mix_sources(docs, temperature=1, volume=15, copy_column=None)
    assert mixed_df.columns == docs.columns
    assert {tuple(row[:4]) for row in mixed_df.distinct().collect()} == set(
        EDGE_CASE_ROWS
    )
    assert dict(mix_sources(docs).dtypes)["copy"] == "bigint"
    assert (
        mix_sources(make_documents(spark, [])).collect()
        == mix_sources(make_documents(spark, [(1, None)])).collect()
        == []
    )


def test_rejects_negative_weights(corpus):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(corpus, {"web": -1})
