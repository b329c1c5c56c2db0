"""Upserts into a keyed Parquet table, for clusters without a table format that supports MERGE."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cohortwise.operators.joins import fits_broadcast, filter_by_keys
from cohortwise.storage import list_matching

COMPACT_EVERY = 16

_FOLDER_NAME = re.compile(r"(\d+)-(full|changes)-([\w.-]+)")


class _Commit(NamedTuple):
    number: int
    is_full: bool
    batch: str
    folder: str


class UpsertTable:
    """A single-writer, merge-on-read table with one row per key, updated in named batches.

    Each batch writes its changes to a separate directory. Periodic compaction writes a full snapshot to limit
    the number of directories that readers scan. A directory is committed once it has a ``_SUCCESS`` marker, so
    batches are atomic and the directories serve as the commit log. Directories are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ):
        self._spark = spark
        self._folder = path
        self._keys = list(keys)
        self._compact_every = compact_every
        self._schema = None
        self._writes = []
        for marker in list_matching(spark, f"{path}/*/_SUCCESS"):
            commit_dir = marker.removesuffix("/_SUCCESS")
            version, commit_type, batch_id = _FOLDER_NAME.fullmatch(
                commit_dir.rpartition("/")[2]
            ).groups()
            self._writes.append(
                _Commit(int(version), commit_type == "full", batch_id, commit_dir)
            )

    @property
    def exists(self) -> bool:
        """Whether any batch has been committed."""
        return bool(self._writes)

    @property
    def batches(self) -> list[str]:
        """The committed batch ids, in commit order."""
        return [commit.batch for commit in self._writes]

    def has_applied(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return str(batch_id) in self.batches

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self.versions())

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``. Evaluates ``df`` more than once.

        Files are sorted by key, so the scan skips data outside the key range of ``df``. Small key sets are
        broadcast, so that only the matching rows are shuffled.
        """
        keys = df.select(*self._keys)
        leading_key = col(self._keys[0])
        min_key, max_key = keys.select(F.min(leading_key), F.max(leading_key)).first()
        candidates = self.versions().filter(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )
        return self._current(
            filter_by_keys(
                candidates, broadcast(keys) if fits_broadcast(keys) else keys
            )
        )

    def versions(self) -> DataFrame:
        """Scan current and some superseded rows without deduplicating; enough for the max of an increasing column."""
        if not self.exists:
            raise FileNotFoundError(f"No batch has been applied to {self._folder} yet.")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*(commit.folder for commit in self._live_writes()))
        self._schema = df.schema
        return df

    def upsert(
        self, df: DataFrame, batch_id: str | int, delete_when: str = "false"
    ) -> bool:
        """Upsert ``df`` (one row per key), deleting keys matching ``delete_when``. Return False if already applied."""
        return self._write(df, batch_id, delete_when, keep_others=self.exists)

    def replace(self, df: DataFrame, batch_id: str | int) -> bool:
        """Overwrite the table with ``df``. Return False if the batch was already applied."""
        return self._write(df, batch_id, "false", keep_others=False)

    def _write(
        self, df: DataFrame, batch_id: str | int, delete_when: str, keep_others: bool
    ) -> bool:
        if self.has_applied(batch_id):
            return False
        version = len(self._writes)
        is_snapshot = not keep_others or len(self._live_writes()) >= self._compact_every
        dir_name = f"{version:010d}-{'full' if is_snapshot else 'changes'}-{batch_id}"
        if not _FOLDER_NAME.fullmatch(dir_name):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-', unlike {batch_id!r}."
            )
        df = df.selectExpr("*", f"{delete_when} AS deleted_", f"{version}L AS write_")
        if is_snapshot and keep_others:
            df = self._latest(self.versions().unionByName(df)).filter("NOT deleted_")
        writer = df.sortWithinPartitions(*self._keys).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self._folder}/{dir_name}", mode="overwrite")
        self._schema = df.schema
        self._writes.append(
            _Commit(version, is_snapshot, str(batch_id), f"{self._folder}/{dir_name}")
        )
        return True

    def _live_writes(self) -> list[_Commit]:
        return self._writes[
            max(commit.number for commit in self._writes if commit.is_full) :
        ]

    def _current(self, versions: DataFrame) -> DataFrame:
        latest = self._latest(versions) if len(self._live_writes()) > 1 else versions
        return latest.filter("NOT deleted_").drop("deleted_", "write_")

    def _latest(self, versions: DataFrame) -> DataFrame:
        row_num = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY write_ DESC) AS age_"
        return versions.selectExpr("*", row_num).filter("age_ = 1").drop("age_")
