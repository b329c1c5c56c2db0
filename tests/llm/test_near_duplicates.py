import re
from fractions import Fraction
from itertools import combinations

import pytest

from cohortwise.llm import near_duplicates
from cohortwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    have_same_rows,
)


def brute_force(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for row in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (row[1] or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(similarity.threshold)
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_ids = [
        min(
            (
                row[0]
                for row, row_group in zip(rows, groups)
                if row_group == group and row[0] is not None
            ),
            default=None,
        )
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with groups around the similarity thresholds, chained edits, shared boilerplate and short texts."""
    texts = [
        replace_random_words(generate_text(group, 150), 100 * group + copy, copy % 6)
        for group in range(4)
        for copy in range(30)
    ]
    texts.append(generate_text(9, 200))
    for step in range(30):
        texts.append(replace_random_words(texts[-1], step, 3))
    texts += [
        f"{generate_text(10, 60)} {generate_text(20 + index, 4 + index % 9)}"
        for index in range(60)
    ]
    texts += [
        "a b",
        "A\tB",
        "b a",
        "a",
        "É",
        "é",
        "a b c",
        "a b c a b c a b",
        "a b c a b c a b c",
    ]
    words = generate_text(11, 22).split()
    texts += [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    return [((index * 7919) % 1_000, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity, block_sets",
    [(SimilarityConfig(3, 0.85), 256), (SimilarityConfig(), 4)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, configure, similarity, block_sets
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = make_near_duplicate_corpus()
    assert have_same_rows(
        near_duplicate_groups(make_documents(spark, rows), similarity).collect(),
        brute_force(rows, similarity),
    )


def test_avoids_all_pairs_comparison_for_boilerplate_and_large_duplicate_groups(
    spark, monkeypatch
):
    member_counts = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(members, *args):
        member_counts.append(members.count())
        return original_tiles(members, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    texts = [f"{generate_text(0, 70)} {generate_text(n + 2, 30)}" for n in range(1_000)]
    texts += [replace_random_words(generate_text(1, 200), n, 1) for n in range(1_000)]
    groups = (
        near_duplicate_groups(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == [*range(1_000), *[1_000] * 1_000]
    assert member_counts[0] < 15 * len(texts) and member_counts[1] == 0


def test_handles_edge_case_rows(spark):
    assert have_same_rows(
        near_duplicate_groups(make_edge_case_documents(spark)).collect(),
        brute_force(EDGE_CASE_ROWS, SimilarityConfig()),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert have_same_rows(
        [row[:4] for row in deduplicated_df.collect()],
        [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:]],
    )
