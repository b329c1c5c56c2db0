"""Write a corpus as shards of raw token ids with a keyed index, and read documents back by key."""

import math
import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, struct, xxhash64

from cohortwise.functions.columns import named_exprs, quoted
from cohortwise.llm.corpus import (
    VALID_TEXT,
    PortableValue,
    map_groups,
    unused_column_name,
)
from cohortwise.llm.kernels.arrays import lengths_to_offsets, slices_by_size
from cohortwise.llm.kernels.encoding import Encoder
from cohortwise.llm.kernels.words import BATCH_BYTES, batch_slices
from cohortwise.llm.token_files import (
    TokenStore,
    attempt_file_name,
    create_file,
    index_part_sql,
    to_key_matrix,
    open_file,
    write_index,
)
from cohortwise.operators.ranking import running_totals
from cohortwise.storage import (
    MaterializeFn,
    list_matching,
    qualify_path,
    read_text_file,
    scratch_tables,
    write_text_file,
)

KEYS_PER_INDEX_PART = 65_536

_LOCATION_SCHEMA = "shard INT, offset BIGINT, n_tokens BIGINT"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    order_by: Sequence[str] = ("doc_id",),
) -> TokenStore:
    """Tokenize ``docs`` and write the token ids to a new folder, appending ``end_id`` to each document.

    The stream is sorted by the ``order_by`` columns (ascending, nulls last), then by id and by text hash. Null or empty
    text produces only ``end_id``. Rows with duplicate ids, including null, are all written and get zero-based ``copy``
    numbers in stream order. Each sort partition becomes one shard, and even identical rows can be split across
    shards. Token ids are stored as uint16 if they all fit, otherwise as uint32.

    Tasks write the files directly, so ``folder`` must be on a shared file system that PyArrow supports. A lost
    executor can leave an orphaned file behind, but the manifest never references it.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if list_matching(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    if (tokenizer_config := read_text_file(spark, tokenizer_file)) is None:
        raise FileNotFoundError(tokenizer_file)
    encoder = Encoder(tokenizer_config)
    id_type = "<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4"
    write_shard = partial(
        _write_shard,
        folder,
        spark.sparkContext.broadcast(PortableValue(encoder)),
        id_type,
        end_id,
    )
    with scratch_tables(spark) as save:
        locations = save(
            _sort_in_stream_order(docs, order_by)
            .select(
                *named_exprs(
                    doc_id="bigint(doc_id)",
                    text=VALID_TEXT,
                    shard="spark_partition_id()",
                )
            )
            .mapInArrow(write_shard, f"doc_id BIGINT, file STRING, {_LOCATION_SCHEMA}")
        )
        shards = (
            locations.groupBy("shard", "file")
            .agg(*named_exprs(size="sum(n_tokens)", n_docs="count(*)"))
            .collect()
        )
        index_files = _write_index(
            locations.drop("file"), folder, sum(shard.n_docs for shard in shards), save
        )
    files, sizes = [None] * (
        n_shards := max((shard.shard + 1 for shard in shards), default=0)
    ), [0] * n_shards
    for shard in shards:
        files[shard.shard], sizes[shard.shard] = shard.file, shard.size
    token_store = TokenStore(folder, id_type, end_id, files, sizes, index_files)
    write_text_file(spark, f"{folder}/manifest.json", token_store.manifest())
    return token_store


def read_stored_keys(spark: SparkSession, token_store: TokenStore) -> DataFrame:
    """Read the ``doc_id`` and ``copy`` of every document in a store."""
    return spark.read.schema("doc_id BIGINT, copy BIGINT").parquet(
        f"{token_store.folder}/keys"
    )


def read_token_store(keys: DataFrame, token_store: TokenStore) -> DataFrame:
    """Look up the distinct ``(doc_id, copy)`` keys in the index and read the matching documents from the shards.

    ``start`` is the document's token offset in the whole stream, and ``n_tokens`` is its length including the end
    id. ``ids`` holds the token ids as little-endian uint32, regardless of the dtype used in the shards.
    """
    broadcast_store = keys.sparkSession.sparkContext.broadcast(
        PortableValue(token_store)
    )
    requested = (
        keys.select(*named_exprs(doc_id="bigint(doc_id)", copy="bigint(copy)"))
        .filter("copy IS NOT NULL")
        .distinct()
    )
    with_part = requested.select(
        "*", *named_exprs(part=index_part_sql(len(token_store.index_files)))
    )
    locations = map_groups(
        with_part,
        "part",
        partial(_look_up_keys, broadcast_store),
        f"doc_id BIGINT, copy BIGINT, {_LOCATION_SCHEMA}",
    )
    schema = "doc_id BIGINT, copy BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return map_groups(
        locations,
        "shard",
        partial(_read_documents, broadcast_store),
        schema,
        order=["offset"],
    )


def _sort_in_stream_order(docs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows, breaking final ties by input partition so that identical rows do not skew a single shard."""
    partition_col = unused_column_name(docs, "origin")
    sort_keys = (
        col(quoted(name)).asc_nulls_last()
        for name in dict.fromkeys([*order_by, "doc_id"])
    )
    return docs.withColumn(partition_col, spark_partition_id()).orderBy(
        *sort_keys, xxhash64("text"), partition_col
    )


def _write_shard(
    folder: str,
    encoder: Broadcast,
    id_type: str,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(filter(len, batches), None)) is None:
        return
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core.
    name = attempt_file_name("shards", first_batch["shard"][0].as_py(), "bin")
    n_written = 0
    with create_file(folder, name) as shard:
        for batch in chain([first_batch], batches):
            for rows in (batch[row_slice] for row_slice in batch_slices(batch["text"])):
                ids, lengths = encoder.value.encode(rows["text"])
                shard.write(
                    np.insert(ids, np.cumsum(lengths), end_id).astype(id_type).tobytes()
                )
                offsets = n_written + lengths_to_offsets(lengths + 1)
                n_written = offsets[-1]
                columns = (
                    rows["doc_id"],
                    [name] * len(rows),
                    rows["shard"],
                    offsets[:-1],
                    lengths + 1,
                )
                yield pa.record_batch(
                    list(columns), ["doc_id", "file", "shard", "offset", "n_tokens"]
                )


def _write_index(
    locations: DataFrame, folder: str, n_docs: int, save: MaterializeFn
) -> list[str | None]:
    """Assign copy numbers per id, write the keys table, and build the index in parts of bounded size."""
    n_shuffle_partitions = int(
        locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_parts = max(math.ceil(n_docs / KEYS_PER_INDEX_PART), n_shuffle_partitions)
    numbered = running_totals(
        locations.withColumn("id", struct("doc_id")),
        ["id"],
        ["shard", "offset"],
        number="1",
    )
    entries = save(
        numbered.selectExpr(
            "doc_id", "number - 1 AS copy", "shard", "offset", "n_tokens"
        )
    )
    entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")

    def write_parts(
        rows: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for part, part_rows in _iter_groups(rows, bounds, "part"):
            yield pa.record_batch(
                {"part": [part], "file": [write_index(folder, part, part_rows)]}
            )

    with_part = entries.select("*", *named_exprs(part=index_part_sql(n_parts)))
    files = dict(
        map_groups(with_part, "part", write_parts, "part BIGINT, file STRING").collect()
    )
    return [files.get(part) for part in range(n_parts)]


def _look_up_keys(
    token_store: Broadcast, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for part, keys in _iter_groups(rows, bounds, "part"):
        exists, entries = token_store.value.look_up(
            part, to_key_matrix(keys["doc_id"], keys["copy"])
        )
        found = keys.filter(exists)
        columns = (
            found["doc_id"],
            found["copy"],
            entries["shard"],
            entries["offset"],
            entries["n_tokens"].astype(int),
        )
        yield pa.record_batch(
            list(columns), ["doc_id", "copy", "shard", "offset", "n_tokens"]
        )


def _read_documents(
    shared: Broadcast, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    token_store = shared.value
    shard_starts = lengths_to_offsets(token_store.shard_sizes)
    for shard_id, locations in _iter_groups(rows, bounds, "shard"):
        with open_file(token_store.folder, token_store.shard_files[shard_id]) as shard:
            for batch in (
                locations[row_slice]
                for row_slice in slices_by_size(
                    locations["n_tokens"].to_numpy(), BATCH_BYTES
                )
            ):
                spans = zip(batch["offset"].to_pylist(), batch["n_tokens"].to_pylist())
                ids = [
                    token_store.read_ids(shard, *span).astype("<u4").tobytes()
                    for span in spans
                ]
                starts = shard_starts[shard_id] + batch["offset"].to_numpy()
                columns = batch["doc_id"], batch["copy"], starts, batch["n_tokens"], ids
                yield pa.record_batch(
                    list(columns), ["doc_id", "copy", "start", "n_tokens", "ids"]
                )


def _iter_groups(
    rows: pa.RecordBatch, bounds: np.ndarray, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, stop in zip(bounds[:-1], bounds[1:]):
        yield rows[key][start].as_py(), rows[start:stop]
