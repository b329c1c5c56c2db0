"""Write results as Parquet datasets, CSV files and catalog tables.

Writes overwrite any previous dataset at the target path, and fail if the directory is not Spark output.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortwise.functions.columns import quoted, string
from cohortwise.storage import generate_unique_name, list_matching, qualify_path


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet dataset and read it back."""
    _require_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df``, and read back the full dataset."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write CSV files with headers in parallel and read them back."""
    _require_replaceable(df.sparkSession, path)
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.csv(path, mode="overwrite", header=True, escape='"')
    return read_csv(df.sparkSession, path, df.schema).select(*map(quoted, df.columns))


def write_report(df: DataFrame, path: str, sort_columns: Sequence[str]) -> DataFrame:
    """Write a small DataFrame (at most a few rows per cluster) as a single sorted, human-readable CSV file."""
    return write_csv(df.repartition(1).sortWithinPartitions(*sort_columns), path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the output of ``write_csv``. Fail on a missing path, header mismatch or malformed row."""
    return spark.read.csv(
        path, schema, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def replace_table(df: DataFrame, name: str, base_dir: str | None = None) -> int:
    """Atomically create or replace the plain Parquet table ``name`` from ``df``, and return the row count.

    Data is written to a new location under ``base_dir``, by default inside the database directory. The table
    location is updated only after the write completes, so readers never see partial data and a failed job leaves
    the table unchanged. An incompatible existing table is also left unchanged and raises an error.
    """
    spark = df.sparkSession
    if exists := spark.catalog.tableExists(name):
        _require_plain_parquet(name, df)
    if base_dir is None:
        database, _, table = name.replace("`", "").rpartition(".")
        database_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        base_dir = f"{database_uri}/{table}.versions"
    location = f"{base_dir}/{generate_unique_name('version')}"
    n_rows = write_parquet(df, location).count()
    if exists:
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION {string(qualify_path(spark, location))}"
        )
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(
            name, qualify_path(spark, location), "parquet", df.schema
        )
    return n_rows


def _require_plain_parquet(name: str, df: DataFrame) -> None:
    """Raise unless the table is unpartitioned, unbucketed Parquet with the same schema as ``df``."""
    spark = df.sparkSession
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    )
    if metadata.get("provider", "").lower() != "parquet" or {
        "partition_columns",
        "bucket_columns",
    } & set(metadata):
        raise ValueError(
            f"Table {name} is not replaced: it is not a Parquet table without partitions or buckets."
        )
    if spark.table(name).dtypes != df.dtypes:
        raise ValueError(f"Table {name} does not have the columns {df.schema.toDDL()}")


def _require_replaceable(spark: SparkSession, output_dir: str) -> None:
    """Raise unless the directory is missing, empty, or holds complete or partial Spark output."""
    if not list_matching(spark, output_dir + "/{_SUCCESS,_temporary}"):
        for path in list_matching(spark, f"{output_dir}/*"):
            if not path.rpartition("/")[2].startswith("part-"):
                raise FileExistsError(
                    f"{output_dir} will not be replaced, because Spark did not write {path}"
                )
