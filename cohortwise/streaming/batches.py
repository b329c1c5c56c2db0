"""Shared ``foreachBatch`` helpers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.storage import materialize

BatchTransform = Callable[[DataFrame, int], DataFrame]


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], base_dir: str
) -> DataStreamWriter:
    """Return a writer that calls ``handler(batch_df, batch_id)`` with each micro-batch's new and updated rows.

    The checkpoint is stored under ``base_dir``. The caller sets the trigger and starts the query. After a
    failure, ``handler`` may receive the same batch again.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{base_dir}/progress"
    )
    return writer.foreachBatch(handler)


def upsert_each_batch(
    stream: DataFrame,
    table: UpsertTable,
    base_dir: str,
    transform: BatchTransform | None = None,
) -> DataStreamWriter:
    """Return a writer that calls ``upsert_batch`` on each micro-batch."""
    return for_each_batch(
        stream,
        lambda df, batch_id: upsert_batch(table, df, batch_id, transform),
        base_dir,
    )


def upsert_batch(
    table: UpsertTable,
    df: DataFrame,
    batch_id: int,
    transform: BatchTransform | None = None,
) -> None:
    """Upsert a batch exactly once. If given, ``transform(df, batch_id)`` is first applied to the materialized batch.

    Spark's state stores require every batch to be fully evaluated, even if it is already committed to the table.
    """
    if table.has_applied(batch_id):
        df.write.format("noop").mode("append").save()
    else:
        table.upsert(
            transform(materialize(df), batch_id) if transform else df, batch_id
        )
