import pytest

from cohortwise.functions.frames import create_small_df
from cohortwise.llm import decontamination
from cohortwise.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    have_same_rows,
)

# Synthetic benchmark items for testing.
BENCHMARK_ITEMS = [
    generate_text(5_000 + size, size) for size in (*range(3, 90), 700, 5_000)
]


def make_benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("block_items", [10_000, 40])
def test_finds_all_verbatim_items_without_false_positives(
    spark, monkeypatch, block_items
):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", block_items)
    reformatted_items = (item.upper().replace(" ", ",\n") for item in BENCHMARK_ITEMS)
    contaminated_texts = [
        f"{generate_text(n, n)} {item}! {generate_text(-n - 200, n % 3)}"
        for n, item in enumerate(reformatted_items)
    ]
    clean_texts = [generate_text(1_000 + seed, 500) for seed in range(50)] + [
        " ".join(reversed(BENCHMARK_ITEMS[40].split()))
    ]
    matches = find_benchmark_items(
        make_documents(spark, enumerate(contaminated_texts + clean_texts)),
        make_benchmark(spark, enumerate(BENCHMARK_ITEMS)),
    )
    expected = [
        (n, n, 1.0, n, n + len(item.split())) for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    assert have_same_rows(matches.drop("row_key").collect(), expected)


def test_finds_items_with_one_word_replaced(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {replace_random_words(BENCHMARK_ITEMS[n % 70 + 15], n, 1)} {generate_text(-n - 1, 30)}",
        )
        for n in range(300)
    ]
    matches = find_benchmark_items(
        make_documents(spark, rows), make_benchmark(spark, enumerate(BENCHMARK_ITEMS))
    ).collect()
    assert all(
        row.item_id == row.doc_id % 70 + 15 and 0.5 <= row.similarity < 1
        for row in matches
    )
    assert len(matches) >= 0.98 * len(rows)


def test_prefix_shared_by_all_items_does_not_match(spark):
    shared_prefix = "which one of the following four statements about this topic do you think is the most accurate"
    items = make_benchmark(
        spark, [(n, f"{shared_prefix} {generate_text(n, 5)}") for n in range(200)]
    )
    docs = make_documents(
        spark,
        [
            (0, f"{shared_prefix} {generate_text(999, 5)}"),
            (1, f"{shared_prefix} {generate_text(7, 5)}"),
        ],
    )
    assert have_same_rows(
        contamination_report(docs, items).collect(),
        [(0, False, [], 0.0), (1, True, [7], 1.0)],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    docs = make_edge_case_documents(spark)
    benchmark_rows = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (None, generate_text(4, 20, "south")),
        (3, None),
        (4, ""),
        (5, "ka"),
    ]
    report = contamination_report(docs, make_benchmark(spark, benchmark_rows)).collect()
    assert len(report) == len({row[0] for row in EDGE_CASE_ROWS})
    assert {row.doc_id: row.item_ids for row in report if row.contaminated} == {
        1: [1],
        2: [1],
        3: [],
    }
    decontaminated_df = drop_contaminated(docs, make_benchmark(spark, benchmark_rows))
    assert decontaminated_df.columns == docs.columns
    assert have_same_rows(
        [row[:4] for row in decontaminated_df.collect()],
        [EDGE_CASE_ROWS[3], *EDGE_CASE_ROWS[5:]],
    )
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
