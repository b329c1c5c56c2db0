"""Shared operator utilities: document keys and helpers for applying kernels to DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortwise.functions.frames import repartition_across_cores
from cohortwise.llm.kernels.arrays import run_starts
from cohortwise.llm.kernels.words import batch_slices

# Orders documents by ID. A null ID falls back to a very large value derived from the text hash.
DOC_SORT_KEY = (
    f"coalesce(bigint(doc_id), {2**63 - 1} - shiftrightunsigned(xxhash64(text), 2))"
)
# Includes the text hash to distinguish different texts that share an ID.
ROW_KEY = f"named_struct('place', {DOC_SORT_KEY}, 'text_hash', xxhash64(text))"
# Kernels decode their input, so invalid UTF-8 sequences are replaced first.
VALID_TEXT = "make_valid_utf8(string(text))"


class PortableValue:
    """Broadcast wrapper that unpickles to the wrapped value. Bundles the value's class so executors need no import."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def map_texts(
    kernel: Callable[..., pa.Array], return_type: str, *extra_columns: str
) -> Column:
    """Apply ``kernel`` to ``text`` and any extra columns as an Arrow UDF, in batches of about 1 MB."""

    def apply(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[rows], *(column[rows] for column in columns))
                for rows in batch_slices(texts)
            ]
        )

    # The kernels are deterministic, but marking the UDF nondeterministic stops Spark re-evaluating it for each filter.
    return arrow_udf(apply, return_type).asNondeterministic()(
        expr(VALID_TEXT), *extra_columns
    )


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel(rows, offsets)`` to complete groups of bounded size, batching many small groups per call."""

    def run_kernel(buffered: list[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        rows = pa.concat_batches(buffered)
        group_starts = np.flatnonzero(run_starts(rows[key].to_numpy()))
        return kernel(rows, np.append(group_starts, len(rows)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if (
                last_group_start
                or buffered
                and buffered[-1][key][-1].as_py() != keys[0]
            ):
                yield from run_kernel([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from run_kernel(buffered)

    return (
        repartition_across_cores(df, key)
        .sortWithinPartitions(key, *order)
        .mapInArrow(apply, schema)
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
