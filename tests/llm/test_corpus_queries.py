"""Test the predefined queries and the pipeline on the sample corpus, edge cases and empty tables."""

import os
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from cohortwise.llm import plain_sql, queries
from cohortwise.llm.token_files import TokenStore
from tests.comparison import assert_same_table, run_sql
from tests.llm.made_up import make_edge_case_documents

QUERIES = [
    queries.document_languages,
    queries.source_mix,
    queries.near_duplicate_components,
    queries.document_licenses,
    queries.repetition_verdicts,
    queries.benchmark_contamination,
    queries.passage_deduplication,
    queries.line_deduplication,
    queries.quality_resample,
    queries.token_round_trip,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def built_ins_only(spark, corpus, monkeypatch, capsys):
    """Return a function that runs a query and fails if any plan has a Python UDF, Cartesian or nested loop join."""
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain()
        original_init(writer, df)

    def run_query(query) -> list:
        result = query(spark, corpus)
        result.explain()
        plans = capsys.readouterr().out
        assert plans.count("Physical Plan") > 2 and not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
        )
        return result.collect()

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    return run_query


def column(folder, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def checksums(texts: list[str]) -> list[tuple]:
    """Return the offset, length and CRC-32 of each text in the concatenated token stream."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    sequences = [
        [*encoded.ids, 2]
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    crcs = [
        zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in sequence))
        for sequence in sequences
    ]
    return list(
        zip(accumulate(map(len, sequences), initial=0), map(len, sequences), crcs)
    )


def find_contaminated_ids(corpus: str) -> set[int]:
    items = [
        item.lower() for item in column(corpus, "benchmark.parquet", "text").values()
    ]
    texts = column(corpus, "documents.parquet", "text")
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.lower() for item in items)
    }


def test_near_duplicates_match_reference_sql(spark, corpus):
    expected = run_sql(corpus, plain_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_table(
        queries.near_duplicate_components(spark, corpus).toArrow(), expected
    )


def test_repetition_verdicts_match_reference_sql(spark, corpus):
    expected = run_sql(corpus, plain_sql.REPETITION_VERDICTS)
    assert_same_table(queries.repetition_verdicts(spark, corpus).toArrow(), expected)


def test_language_id_accuracy_on_held_out_documents(spark, corpus):
    labels = column(corpus, "documents.parquet", "lang")
    rows = queries.document_languages(spark, corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_flags_exactly_the_contaminated_documents(spark, corpus):
    flagged = (
        queries.benchmark_contamination(spark, corpus)
        .where("contaminated AND NOT kept")
        .collect()
    )
    assert {row.doc_id for row in flagged} == find_contaminated_ids(corpus) != set()


def test_licenses_match_substring_search(corpus, built_ins_only):
    phrases = {
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    texts = column(corpus, "documents.parquet", "text")
    expected = {
        doc_id: [name for name in phrases if phrases[name] in text.lower()]
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: row.licenses for row in built_ins_only(queries.document_licenses)
    } == expected


def test_line_deduplication_matches_reference_implementation(corpus, built_ins_only):
    def is_near_duplicate(left: list, right: list) -> bool:
        common_affix_len = len(os.path.commonprefix([left, right])) + len(
            os.path.commonprefix([left[::-1], right[::-1]])
        )
        return (
            min(len(left), len(right)) >= 5
            and common_affix_len >= max(len(left), len(right)) - 1
        )

    seen, expected = defaultdict(list), {}
    for doc_id, text in sorted(column(corpus, "documents.parquet", "text").items()):
        expected[doc_id] = []
        for line_number, words in enumerate(map(str.split, text.split("\n"))):
            boundary_words = words[:1] + words[-1:]
            candidates = (
                line
                for word in boundary_words
                for delta in (-1, 0, 1)
                for line in seen[word, len(words) + delta]
            )
            if any(
                words == candidate or is_near_duplicate(words, candidate)
                for candidate in candidates
            ):
                expected[doc_id].append(line_number)
            for word in boundary_words:
                seen[word, len(words)].append(words)
    assert {
        row.doc_id: row.removed_lines
        for row in built_ins_only(queries.line_deduplication)
    } == expected


def test_passage_deduplication_removes_long_repeats_and_preserves_unique_text(
    spark, corpus
):
    def find_docs_with_duplicate_ngrams(n: int) -> set[int]:
        seen, doc_ids = set(), set()
        for doc_id, text in sorted(column(corpus, "documents.parquet", "text").items()):
            words, n_seen = text.split(), len(seen)
            ngram_hashes = [
                hash(tuple(words[start : start + n]))
                for start in range(len(words) - n + 1)
            ]
            seen.update(ngram_hashes)
            if len(seen) < n_seen + len(ngram_hashes):
                doc_ids.add(doc_id)
        return doc_ids

    modified_rows = (
        queries.passage_deduplication(spark, corpus)
        .where("n_removed_chars > 0")
        .collect()
    )
    assert (
        set()
        < find_docs_with_duplicate_ngrams(51)
        <= {row.doc_id for row in modified_rows}
        <= find_docs_with_duplicate_ngrams(5)
    )


def test_resampling_keeps_high_quality_and_drops_low_quality_documents(spark, corpus):
    quality = column(corpus, "labels.parquet", "quality")
    outcomes = Counter(
        (quality.get(row.doc_id), row.kept)
        for row in queries.quality_resample(spark, corpus).collect()
    )
    assert (
        outcomes[1, True] > 20 * outcomes[1, False]
        and outcomes[0, False] > 2 * outcomes[0, True]
    )


def test_token_checksums_match_reference_tokenizer(spark, corpus):
    texts = column(corpus, "documents.parquet", "text")
    rows = queries.token_round_trip(spark, corpus).orderBy("doc_id").collect()
    assert [row[1:4] for row in rows] == checksums(
        [texts[doc_id] for doc_id in sorted(texts)]
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    rows = corpus_pipeline.run(spark, corpus, str(tmp_path)).orderBy("start").collect()
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == pq.read_schema(f"{corpus}/documents.parquet").names
        for table in stage_outputs
    )
    identified, deduplicated, decontaminated, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in stage_outputs
    )
    texts = column(corpus, "documents.parquet", "text")
    assert len(identified) >= 0.99 * len(texts)
    assert deduplicated < identified and len(deduplicated) == len(
        {texts[doc_id] for doc_id in deduplicated}
    ) > 0.8 * len(texts)
    assert set(decontaminated) == set(deduplicated) - find_contaminated_ids(corpus)
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1
    assert Counter(row.doc_id for row in rows) == mixed
    assert [row.doc_id for row in rows] == stage_outputs[-1]["doc_id"].to_pylist()
    assert [row[1:4] for row in rows] == checksums([texts[row.doc_id] for row in rows])
    assert (
        sum(TokenStore.open(f"{tmp_path}/tokens").shard_sizes)
        == rows[-1].start + rows[-1].n_tokens
    )


def test_every_stage_handles_edge_case_rows(spark, corpus):
    docs = make_edge_case_documents(spark)
    with ThreadPoolExecutor(5) as pool:
        results = list(
            pool.map(
                lambda stage: stage[1](spark, docs, corpus).toArrow(),
                corpus_pipeline.STAGES,
            )
        )
    assert all(
        result.num_rows and result.column_names == docs.columns
        for result in results[:-1]
    )
    assert results[-1].num_rows == docs.count()


def test_empty_tables_return_empty_results(spark, corpus, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus}/{name}").empty_table(), tmp_path / name
        )
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        assert list(results) == [[]] * len(QUERIES)
