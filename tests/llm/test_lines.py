import random
from itertools import product

import pytest

from cohortwise.functions.frames import create_small_df
from cohortwise.llm.lines import remove_repeated_lines, filter_by_edit_distance
from cohortwise.operators import joins
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    have_same_rows,
)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_token in left:
        previous_row, row = row, [row[0] + 1]
        for index, right_token in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[index + 1] + 1,
                    previous_row[index] + (left_token != right_token),
                )
            )
    return row[-1]


def brute_force(
    rows: list[tuple], max_edits: int, min_words: int, split=str.split
) -> list[tuple]:
    def is_duplicate(left: list, right: list) -> bool:
        return (
            left == right
            or min(len(left), len(right)) >= min_words
            and edit_distance(left, right) <= max_edits
        )

    seen, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_index, words in enumerate(
            split(line) if line.strip() else [] for line in lines
        ):
            if words and any(is_duplicate(words, seen_words) for seen_words in seen):
                removed.append(line_index)
            seen.append(words)
        retained_lines = [
            line for line_index, line in enumerate(lines) if line_index not in removed
        ]
        result.append((doc_id, "\n".join(retained_lines), len(lines), removed))
    return result


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_filter_matches_reference_on_all_short_sequences(
    spark, max_edits
):
    sequences = [
        list(letters) for size in range(6) for letters in product("ab", repeat=size)
    ]
    pairs = list(product(sequences, repeat=2))
    matched_df = filter_by_edit_distance(
        create_small_df(spark, pairs, "a ARRAY<STRING>, b ARRAY<STRING>"),
        "a",
        "b",
        max_edits,
    )
    assert have_same_rows(
        matched_df.collect(),
        [pair for pair in pairs if edit_distance(*pair) <= max_edits],
    )


@pytest.mark.parametrize(
    "max_edits, alphabet, broadcast",
    [(0, "abc", True), (1, "abc", False), (2, "abcdeA", True)],
)
def test_line_deduplication_matches_brute_force(
    spark, monkeypatch, max_edits, alphabet, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(max_edits)

    def generate_line() -> str:
        return rng.choice([" ", " \t"]).join(
            rng.choices(alphabet, k=rng.randint(0, 10))
        )

    rows = [
        (rng.randrange(10**9), "\n".join(generate_line() for _ in range(8)))
        for _ in range(50)
    ]
    cleaned_df = remove_repeated_lines(
        make_documents(spark, rows), max_edits, min_words=4
    )
    assert have_same_rows(cleaned_df.collect(), brute_force(rows, max_edits, 4))


def test_character_level_line_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("aé😀 \r\n", [5, 3, 3, 2, 1, 2], k=70)))
        for doc_id in range(40)
    ]
    cleaned_df = remove_repeated_lines(
        make_documents(spark, rows), min_words=4, unit="character"
    )
    assert have_same_rows(cleaned_df.collect(), brute_force(rows, 1, 4, split=list))


def test_handles_edge_case_rows_long_lines_and_many_near_duplicates(spark):
    near_duplicate_rows = [
        (100, replace_random_words(generate_text(6, 60_000), 0, 1)),
        (101, "la " * 5_000),
        (102, "la " * 5_001),
    ]
    near_duplicate_rows += [
        (200 + page, f"page {page} of the archive") for page in range(2_000)
    ]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, near_duplicate_rows), allowMissingColumns=True
    )
    expected_empty_ids = {2, 100, 102, *range(201, 2_200)}
    expected = [
        (
            doc_id,
            (
                ""
                if doc_id in expected_empty_ids
                else "kato nuta\n" if doc_id == 12 else text
            ),
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS + near_duplicate_rows
    ]
    assert have_same_rows(
        remove_repeated_lines(docs).select("doc_id", "text").collect(), expected
    )
