import random
import re
from collections import Counter

from cohortwise.llm.repetition import apply_repetition_rules
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    have_same_rows,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_ngram_positions(words: list[str], size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    ngram_counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(size)
    }


def counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_words = [
        words[position] for position in find_repeated_ngram_positions(words, 5)
    ]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_words),
        len("".join(repeated_words)),
    )


def test_repetition_metrics_match_brute_force_ngram_counts(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "bé", "A", "c\n", "<d>"][: 1 + n % 5], k=n % 70))
        for n in range(400)
    ]
    for row in apply_repetition_rules(
        make_documents(spark, enumerate(texts))
    ).collect():
        words = split_words(texts[row.doc_id])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts(
            row.doc_id, texts[row.doc_id]
        )
        assert [
            position for start, end in row.repeats for position in range(start, end)
        ] == sorted(find_repeated_ngram_positions(words, 5))
        assert row.longest_repeat == max(
            (
                size
                for size in range(5, 70)
                if find_repeated_ngram_positions(words, size)
            ),
            default=0,
        )


def test_each_threshold_is_enforced_independently(spark):
    long_words = " ".join(letter * 30 for letter in "abcde")
    texts = {
        (False, True): generate_text(0, 10),
        (True, False): generate_text(0, 9),
        (False, False): f"{long_words} {generate_text(0, 100)} {long_words}",
    }
    cases = [
        *texts.items(),
        (
            (True, False),
            f"{generate_text(1, 11)} {generate_text(0, 80)} {generate_text(1, 11)}",
        ),
        (
            (False, True),
            f"{generate_text(1, 100)} {generate_text(0, 2_000)} {generate_text(1, 100)}",
        ),
        (
            (False, False),
            f"{generate_text(1, 101)} {generate_text(0, 2_000)} {generate_text(1, 101)}",
        ),
    ]
    actual = (
        apply_repetition_rules(
            make_documents(spark, enumerate(text for _, text in cases))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in actual] == [
        expected for expected, _ in cases
    ]


def test_handles_edge_case_rows(spark):
    metrics_df = apply_repetition_rules(make_edge_case_documents(spark)).select(
        *COUNT_COLUMNS
    )
    assert have_same_rows(
        metrics_df.collect(), [counts(*row[:2]) for row in EDGE_CASE_ROWS]
    )
