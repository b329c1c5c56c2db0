import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortwise.functions.frames import create_small_df
from cohortwise.llm.token_store import (
    TokenStore,
    read_token_store,
    read_stored_keys,
    write_token_store,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    have_same_rows,
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, end_id, id_type",
    [("word_bpe_49k.json", 2, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_edge_case_rows_round_trip(spark, tmp_path, many_tasks, name, end_id, id_type):
    store_dir = tmp_path / "token store"
    write_token_store(
        make_edge_case_documents(spark), str(store_dir), tokenizer_file(name), end_id
    )
    store = TokenStore.open(str(store_dir))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = (
        read_token_store(read_stored_keys(spark, store), store)
        .orderBy("start")
        .collect()
    )
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]

    expected = [
        (
            row[0],
            [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id],
        )
        for row in EDGE_CASE_ROWS
    ]
    assert have_same_rows(zip((row.doc_id for row in rows), token_ids), expected)
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
        None,
        None,
    ]
    assert store.id_type == id_type and sum(map(bool, store.shard_files)) > 1
    token_stream = np.concatenate(
        [np.fromfile(store_dir / file, id_type) for file in store.shard_files if file]
    )
    assert token_stream.tolist() == sum(token_ids, [])

    copy_counts, offset = Counter(), 0
    for row, doc_tokens in zip(rows, token_ids):
        assert (row["copy"], row.start, row.n_tokens) == (
            copy_counts[row.doc_id],
            offset,
            len(doc_tokens),
        )
        assert store.get(row.doc_id, row["copy"]).tolist() == doc_tokens
        copy_counts[row.doc_id] += 1
        offset += len(doc_tokens)


def test_ignores_unknown_keys_and_orphaned_shard_files(spark, tmp_path):
    docs = make_documents(
        spark, [(2 * index, generate_text(index, 3)) for index in range(500)]
    )
    store = write_token_store(docs, str(tmp_path), tokenizer_file(), 2)
    (tmp_path / "shards" / "000000-of-a-lost-task.bin").write_bytes(b"\x01\x00")
    lookup_keys_df = create_small_df(
        spark,
        [(doc_id, copy) for doc_id in range(1_000) for copy in (0, 1)],
        "doc_id INT, copy INT",
    )
    matched_df = read_token_store(lookup_keys_df, store).select("doc_id", "copy")
    assert have_same_rows(matched_df.collect(), [(2 * n, 0) for n in range(500)])
    assert [store.get(doc_id) is None for doc_id in range(200)] == [False, True] * 100
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), tokenizer_file(), 2)


def test_duplicate_rows_are_split_across_shards(spark, tmp_path, many_tasks):
    docs = spark.range(0, 6_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 3000, id) AS doc_id", "'kato' AS text"
    )
    store = write_token_store(docs, str(tmp_path), tokenizer_file(), 2)
    assert max(store.shard_sizes) < 0.2 * sum(store.shard_sizes)
    assert (
        store.get(3_000, 2_999).tolist() == store.get(1).tolist()
        and store.get(3_000, 3_000) is None
    )


def test_empty_store_has_no_keys(spark, tmp_path):
    store = write_token_store(
        make_documents(spark, []), str(tmp_path), tokenizer_file(), 2
    )
    assert store.get(1) is None
    assert (
        read_token_store(
            create_small_df(spark, [(1, 0)], "doc_id INT, copy INT"), store
        ).collect()
        == []
    )
