"""Shared storage helpers for persisting intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MaterializeFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a unique directory or table name starting with ``prefix``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to shared storage.

    Subsequent actions see identical rows, and executor loss triggers a re-read instead of a recompute.
    """
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def store(table: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Materialize ``table`` as Parquet under ``base_dir``; smaller than a checkpoint and supports column pruning."""
    spark = table.sparkSession
    location = (
        f"{base_dir or get_checkpoint_dir(spark)}/{generate_unique_name('table')}"
    )
    table.write.parquet(location)
    return spark.read.schema(table.schema).parquet(location)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a ``store`` function that writes a job's intermediate results to a scratch directory, deleted on exit."""
    scratch_dir = fresh_folder(spark, "scratch")
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield lambda table: store(table, scratch_dir)
    finally:
        file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"Could not move {source} to {target}")


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Read a small metadata file as text, or return None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small metadata file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location, supporting every URI scheme that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
