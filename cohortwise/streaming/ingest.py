"""Load transaction CSV files into a typed table as they land in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.schemas import TRANSACTION_TYPES
from cohortwise.sources.csv_files import STRICT, Delivery, Dialect, read_lines
from cohortwise.sources.outputs import write_parquet
from cohortwise.storage import list_matching
from cohortwise.streaming.batches import for_each_batch

_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {"file_name": "STRING", **TRANSACTION_TYPES}.items()
)


def ingest_csv(
    spark: SparkSession, input_folder: str, folder: str, dialect: Dialect = STRICT
) -> DataStreamWriter:
    """Append new files to ``transactions`` under ``folder``, and quarantine malformed input alongside it.

    Writes are idempotent: each micro-batch writes its own partition of every output and overwrites it on retry.
    """

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id}"
        valid_df = (
            Delivery.parse(lines, input_folder, dialect)
            .quarantine(folder, partition)
            .accepted()
        )
        write_parquet(valid_df, f"{folder}/transactions/{partition}")

    return for_each_batch(
        read_lines(spark.readStream, input_folder), ingest_batch, folder
    )


def ingested_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed rows ingested so far, with their ``file_name``. Empty until the first file is loaded."""
    existing_paths = list_matching(spark, f"{folder}/transactions")
    return spark.read.schema(_SCHEMA).parquet(*existing_paths).drop("batch")
