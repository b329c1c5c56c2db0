"""Replay stored data through a streaming job, one batch at a time, to backfill a new streaming table."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.functions.threads import run_concurrently
from cohortwise.storage import fresh_folder, move


class ReplaySource:
    """A streaming file source backed by a new folder that receives one complete batch at a time."""

    def __init__(self, batches: Sequence[DataFrame]):
        self._spark = batches[0].sparkSession
        self._loads = batches
        self._folder = fresh_folder(self._spark, "inbox")

    def deliveries(self) -> Iterator[int]:
        """Stage all batches, then move one into the source folder per iteration and yield its index."""
        staging_paths = [
            f"{self._folder}/waiting/{index}" for index in range(len(self._loads))
        ]
        run_concurrently(
            self._spark,
            *(
                partial(df.write.parquet, path)
                for df, path in zip(self._loads, staging_paths)
            ),
        )
        for index, path in enumerate(staging_paths):
            move(self._spark, path, f"{self._folder}/landed/{index}")
            yield index

    def stream(self) -> DataFrame:
        """Read the delivered batches as a stream with the source table's schema."""
        reader = self._spark.readStream.schema(self._loads[0].schema)
        return reader.parquet(f"{self._folder}/landed", recursiveFileLookup=True)


def replay(
    spark: SparkSession,
    deliveries: Iterable[object],
    build_writer: Callable[[], DataStreamWriter],
) -> None:
    """After each delivery, resume the query from its checkpoint and run it until all available data is processed."""
    for _ in deliveries:
        build_writer().trigger(availableNow=True).start().awaitTermination()
