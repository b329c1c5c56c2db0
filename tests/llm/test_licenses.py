import pytest

from cohortwise.llm.license_notices import NOTICES
from cohortwise.llm.licenses import find_licenses, license_report
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def test_detects_all_notices_regardless_of_position_and_formatting(spark):
    notices = [(name, text) for name in NOTICES for text in NOTICES[name]]
    cases = [
        (
            [name],
            f"{generate_text(index, 3 * index)}\n{text.upper().replace(' ', ' \n* ')}. {generate_text(index, 20)}",
        )
        for index, (name, text) in enumerate(notices)
    ]
    cases += [
        (
            ["GPL-2.0", "GPL-3.0"],
            f"{NOTICES['GPL-2.0'][0]} {generate_text(0, 5)} {NOTICES['GPL-3.0'][0]}",
        ),
        (
            [],
            "The driving license was released under the counter, and all seats are reserved.",
        ),
        (
            [],
            f"Licensed under the Apache {generate_text(0, 200)} the Apache License, Version 2.0",
        ),
    ]
    report = license_report(
        make_documents(spark, enumerate(text for _, text in cases))
    ).collect()
    assert {row.doc_id: row.licenses for row in report} == dict(
        enumerate(names for names, _ in cases)
    )


def test_containment_matches_exact_shingle_set_containment(spark):
    def get_shingles(text: str) -> set:
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    # Synthetic license templates.
    notices = {f"made-up-{size}": [generate_text(size, size)] for size in (12, 40, 130)}
    texts = [
        f"{generate_text(1_000 + seed, 7 * seed)} {replace_random_words(text, seed, seed * len(text.split()) // 130)} {generate_text(999, 9)}"
        for [text] in notices.values()
        for seed in range(20)
    ]
    containment_scores = {
        (doc_id, name): len(get_shingles(text) & get_shingles(template))
        / len(get_shingles(template))
        for doc_id, text in enumerate(texts)
        for name, [template] in notices.items()
    }
    expected = {key: score for key, score in containment_scores.items() if score >= 0.8}
    matches = find_licenses(make_documents(spark, enumerate(texts)), notices).collect()
    assert 20 < len(expected) < len(texts)
    assert {(row.doc_id, row.license): row.containment for row in matches} == expected
    assert [(row.start, row.end) for row in matches if row.doc_id == 3] == [(21, 33)]


def test_handles_edge_case_rows(spark):
    licensed_rows = [
        (20, "All rights reserved"),
        (20, "All rights reserved"),
        (None, "Released under the MIT License"),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, licensed_rows), allowMissingColumns=True
    )
    expected = {row[0]: [] for row in EDGE_CASE_ROWS} | {
        20: ["LicenseRef-All-Rights-Reserved"],
        None: ["MIT"],
    }
    report = license_report(docs).collect()
    assert (
        len(report) == len(expected)
        and {row.doc_id: row.licenses for row in report} == expected
    )


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(make_documents(spark, []), {"short": ["two words"]})
