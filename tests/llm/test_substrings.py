from cohortwise.llm import substrings
from cohortwise.llm.substrings import remove_repeated_passages
from cohortwise.storage import store
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def remove_spans(text: str, spans: list) -> str:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_keeps_first_occurrence_of_passage_and_removes_duplicates(spark):
    rows, passage_spans = [], {}
    for doc_id in range(300):
        lang = list(SYLLABLES)[doc_id % 3]
        prefix = generate_text(1_000 + doc_id, doc_id % 41, lang)
        passage = generate_text(doc_id % 60, 51, lang)
        rows.append(
            (
                doc_id,
                f"{prefix} {passage} {generate_text(2_000 + doc_id, doc_id % 7, lang)}",
            )
        )
        passage_spans[doc_id] = len(prefix) + 1, len(prefix) + 1 + len(passage)
    for row in remove_repeated_passages(make_documents(spark, rows)).collect():
        text, (passage_start, passage_end) = (
            rows[row.doc_id][1],
            passage_spans[row.doc_id],
        )
        assert row.text == remove_spans(
            text, row.removed
        ) and row.n_removed_chars == len(text) - len(row.text)
        if row.doc_id < 60:
            assert row.removed == []
        else:
            [(start, end)] = row.removed
            assert passage_start - 20 <= start and end <= passage_end + 20
            assert (
                len(text[start:end].encode())
                >= len(text[passage_start:passage_end].encode()) - 2 * 64 - 16
            )


def test_keeps_short_phrases_and_removes_duplicates_within_a_document(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {generate_text(99, 8)} {generate_text(-n - 50, 40)}",
        )
        for n in range(20)
    ]
    rows.append(
        (20, f"{generate_text(98, 60)} {generate_text(97, 30)} {generate_text(98, 60)}")
    )
    [changed_row] = (
        remove_repeated_passages(make_documents(spark, rows))
        .filter("n_removed_chars > 0")
        .collect()
    )
    assert changed_row.doc_id == 20 and changed_row.text.startswith(
        f"{generate_text(98, 60)} {generate_text(97, 30)}"
    )


def test_documents_with_same_id_have_separate_repeat_lists(spark, monkeypatch):
    stored_dfs = []
    monkeypatch.setattr(
        substrings, "store", lambda df: stored_dfs.append(store(df)) or stored_dfs[-1]
    )
    rows = [
        (doc_id, generate_text(seed, 60))
        for seed in range(200)
        for doc_id in (seed, 1_000)
    ]
    cleaned_rows = remove_repeated_passages(make_documents(spark, rows)).collect()
    assert sorted(row[:2] for row in cleaned_rows) == rows[::2] + [(1_000, "")] * 200
    assert max(len(row.repeats) for row in stored_dfs[0].collect()) <= max(
        row.n_chunks for row in cleaned_rows
    )


def test_handles_edge_case_rows(spark):
    cleaned_rows = remove_repeated_passages(make_edge_case_documents(spark)).collect()
    assert len(cleaned_rows) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in cleaned_rows if row.removed} == {2, 10, 11, 12}
    expected_unchanged = sorted(
        repr(row[:2]) for row in EDGE_CASE_ROWS if row[0] not in (2, 10, 11, 12)
    )
    assert (
        sorted(repr(row[:2]) for row in cleaned_rows if not row.removed)
        == expected_unchanged
    )
    assert [row.text for row in cleaned_rows if row.doc_id == 2] == [""]
