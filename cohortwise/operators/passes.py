"""Run iterative fits whose steps are sums over the rows, sharing each pass over the data between many fits.

A fit is a generator. It yields an *aggregator*, a function from a block of rows to a vector, and receives the
sum of that vector over all its blocks. A fit can therefore be written like a local loop, while the rows stay on
the executors and only model-sized aggregates are sent to the driver.
"""

from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from cohortwise.functions.vectors import (
    indices_by_value,
    split_by,
    to_matrix,
    to_vector,
)

BlockAggregator = Callable[[np.ndarray], np.ndarray]
Result = TypeVar("Result")
Fit = Generator[BlockAggregator, np.ndarray, Result]

FAN_IN = 32

# Maximum number of rows passed to an aggregator per call.
ROWS_PER_BLOCK = 10_000

# Spark passes thousands of records to a task per batch. Cached rows are packed into binary chunks (strips) of about
# this size, so that a batch stays at a few megabytes regardless of partition size.
BYTES_PER_STRIP = 512

_SUMS_SCHEMA = (
    StructType()
    .add("tally", IntegerType())
    .add("source", IntegerType())
    .add("sums", ArrayType(DoubleType()))
)
_ARROW_SUMS_SCHEMA = pa.schema(
    {"tally": pa.int32(), "source": pa.int32(), "sums": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class Blocks:
    """A DataFrame that tasks read as dense matrices, each holding records from a single group, one per column."""

    table: DataFrame
    n_partitions: int

    @classmethod
    def pack(cls, df: DataFrame, values: str, group: str = "0") -> "Blocks":
        """Build blocks from the array expression ``values``. ``group`` is a SQL expression for a row's group id."""
        table = df.selectExpr(f"int({group}) AS group", f"{values} AS values")
        return cls(table, table.rdd.getNumPartitions())

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Persist the blocks for the duration of the context. Blocks on a lost executor are recomputed."""
        strips = self.table.mapInArrow(
            _to_strips, "group INT, height INT, strip BINARY"
        ).persist()
        try:
            # Populate the cache eagerly; doing so during a pass would need two Python workers per task.
            strips.count()
            yield Blocks(strips, self.n_partitions)
        finally:
            strips.unpersist()

    def add_up(
        self, aggregators: Sequence[tuple[int, BlockAggregator]]
    ) -> list[np.ndarray]:
        """Sum each aggregator over its group's blocks in a single pass. Each group must be non-empty.

        Partial sums are merged by tree aggregation, with at most ``FAN_IN`` inputs per aggregator in each merge.
        """
        sums = self.table.mapInArrow(
            partial(_aggregate_partition, aggregators), _SUMS_SCHEMA
        )
        n_sources = self.n_partitions
        while n_sources > FAN_IN:
            bucketed = sums.selectExpr(
                "tally", f"int(source DIV {FAN_IN}) AS source", "sums"
            )
            sums = bucketed.groupBy("tally", "source").applyInArrow(
                _merge_sums, _SUMS_SCHEMA
            )
            n_sources = -(-n_sources // FAN_IN)
        totals = [0.0] * len(aggregators)
        partial_sums = sums.toArrow().sort_by("source")
        for index, values in zip(
            partial_sums["tally"].to_pylist(), to_vector(partial_sums["sums"])
        ):
            totals[index] = totals[index] + values
        return totals

    def run(
        self, fits: Sequence[Fit[Result]], groups: Sequence[int] | None = None
    ) -> list[Result]:
        """Run each fit on its group's rows, sharing passes until the slowest fit finishes."""
        groups = groups or [0] * len(fits)
        results = {}
        pending = {index: next(fit) for index, fit in enumerate(fits)}
        while pending:
            totals = self.add_up(
                [(groups[index], aggregator) for index, aggregator in pending.items()]
            )
            for index, sums in zip(list(pending), totals):
                try:
                    pending[index] = fits[index].send(sums)
                except StopIteration as stop:
                    results[index] = stop.value
                    del pending[index]
        return [results[index] for index in range(len(fits))]


def run_on_block(fit: Fit[Result], block: np.ndarray) -> Result:
    """Run a fit locally on a single in-memory block that holds all of its rows."""
    try:
        aggregator = next(fit)
        while True:
            aggregator = fit.send(aggregator(block))
    except StopIteration as stop:
        return stop.value


def _to_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"group": pa.int32(), "height": pa.int32(), "strip": pa.binary()}
    )
    for batch in batches:
        for group, rows in split_by(batch, "group").items():
            values = to_matrix(rows["values"])
            rows_per_strip = max(BYTES_PER_STRIP // values[0].nbytes, 1)
            strips = [
                values[start : start + rows_per_strip].tobytes()
                for start in range(0, len(values), rows_per_strip)
            ]
            yield pa.record_batch(
                [[group] * len(strips), [values.shape[1]] * len(strips), strips],
                schema=schema,
            )


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(group, block)`` pairs from a batch of rows or packed strips."""
    for group, rows in split_by(batch, "group").items():
        if "values" in rows.column_names:
            values = to_matrix(rows["values"])
        else:
            buffer = rows["strip"].buffers()[-1][: rows["strip"].total_values_length]
            values = np.frombuffer(buffer).reshape(-1, rows["height"][0].as_py())
        for start in range(0, len(values), ROWS_PER_BLOCK):
            yield group, np.ascontiguousarray(values[start : start + ROWS_PER_BLOCK].T)


def _aggregate_partition(
    aggregators: Sequence[tuple[int, BlockAggregator]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    indices_by_group = indices_by_value(np.array([group for group, _ in aggregators]))
    sums = {}
    for batch in batches:
        for group, block in _iter_blocks(batch):
            for index in indices_by_group.get(group, ()):
                sums[index] = sums.get(index, 0.0) + aggregators[index][1](block)
    partition_id = TaskContext.get().partitionId()
    yield pa.record_batch(
        [list(sums), [partition_id] * len(sums), list(sums.values())],
        schema=_ARROW_SUMS_SCHEMA,
    )


def _merge_sums(sums: pa.Table) -> pa.Table:
    merged = [to_matrix(sums["sums"]).sum(axis=0)]
    return pa.table(
        [sums["tally"][:1], sums["source"][:1], merged], schema=_ARROW_SUMS_SCHEMA
    )
