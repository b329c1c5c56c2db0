"""File format of a token store. Spark tasks write the files, which can be read with or without Spark.

``manifest.json``  the token id dtype, the shards in stream order with their sizes, and the index parts; written last
``shards/*.bin``   raw little-endian token ids, so that a trainer can memory-map a shard
``index/*.mph``    an 8-byte length prefix, a minimal perfect hash, then one ``INDEX_ENTRY_DTYPE`` per key in slot order
``keys/``          a Parquet table of all keys

A key consists of a nullable document id and a copy number that distinguishes rows with the same id.
"""

import json
import uuid
import zlib
from dataclasses import asdict, dataclass
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from cohortwise.llm.kernels.perfect_hash import PerfectHash, hash_keys

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
_FINGERPRINT_SEED = -1


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. Empty shards and index parts have no file."""

    folder: str
    id_type: str
    end_id: int
    shard_files: list[str | None]
    shard_sizes: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open the store at ``folder``, an absolute path with an optional URI scheme."""
        with open_file(folder, "manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def manifest(self) -> str:
        """Serialize the manifest read by ``open``. It omits the folder so that the store can be moved."""
        return json.dumps(
            {name: value for name, value in asdict(self).items() if name != "folder"}
        )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is missing. Takes four small reads at any store size."""
        partition_key = ":".join(
            str(part) for part in (doc_id, copy) if part is not None
        )
        index_file = self.index_files[
            zlib.crc32(partition_key.encode()) % len(self.index_files)
        ]
        if index_file is None:
            return None
        key = to_key_matrix(pa.array([doc_id], pa.int64()), pa.array([copy]))
        with open_file(self.folder, index_file) as index:
            [slot] = _read_perfect_hash(index).numbers(key)
            entry = np.frombuffer(
                index.read_at(
                    INDEX_ENTRY_DTYPE.itemsize,
                    index.tell() + max(slot, 0) * INDEX_ENTRY_DTYPE.itemsize,
                ),
                INDEX_ENTRY_DTYPE,
            )
        if entry["fingerprint"] != hash_keys(key, _FINGERPRINT_SEED):
            return None
        [(_, offset, shard, n_tokens)] = entry.tolist()
        with open_file(self.folder, self.shard_files[shard]) as shard_file:
            return self.read_ids(shard_file, offset, n_tokens)

    def look_up(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index part, returning a mask of the keys found and their index entries."""
        if self.index_files[part] is None:
            return np.zeros(len(keys), bool), np.empty(0, INDEX_ENTRY_DTYPE)
        with open_file(self.folder, self.index_files[part]) as index:
            slots = _read_perfect_hash(index).numbers(keys)
            entries = np.frombuffer(index.read(), INDEX_ENTRY_DTYPE)[slots]
        exists = entries["fingerprint"] == hash_keys(keys, _FINGERPRINT_SEED)
        return exists, entries[exists]

    def read_ids(self, shard: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        """Read ``n_tokens`` token ids from an open shard, starting at token ``offset``."""
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            shard.read_at(n_tokens * itemsize, offset * itemsize),
            self.id_type,
            count=n_tokens,
        )


def index_part_sql(n_parts: int) -> str:
    """Return the SQL expression that assigns a key to an index part. Must match ``TokenStore.get``."""
    return f"int(crc32(concat_ws(':', doc_id, copy)) % {n_parts})"


def to_key_matrix(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    """Encode keys as an integer matrix with one row per key."""
    return np.column_stack(
        [
            np.asarray(column)
            for column in (doc_ids.fill_null(0), doc_ids.is_null(), copies)
        ]
    )


def write_index(folder: str, part: int, locations: pa.Table) -> str:
    """Write an index part that maps document keys to shard locations, and return its file name."""
    keys = to_key_matrix(locations["doc_id"], locations["copy"])
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.numbers(keys)
    entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = hash_keys(keys, _FINGERPRINT_SEED)
    for field in ("offset", "shard", "n_tokens"):
        entries[field][slots] = locations[field].to_numpy()
    name = attempt_file_name("index", part, "mph")
    hash_bytes = perfect_hash.to_bytes()
    with create_file(folder, name) as index:
        index.write(
            len(hash_bytes).to_bytes(8, "little") + hash_bytes + entries.tobytes()
        )
    return name


def attempt_file_name(subdir: str, partition_id: int, extension: str) -> str:
    """Generate a file name unique to this task attempt. The manifest lists only files from successful attempts."""
    return f"{subdir}/{partition_id:06d}-{uuid.uuid4().hex[:12]}.{extension}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new store file for writing."""
    file_system, path = _resolve_path(folder, name)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a store file for reading."""
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """Resolve the file system and path. Spark leaves URIs unescaped, but PyArrow expects them percent-encoded."""
    location = f"{folder}/{name}"
    return fs.FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe="/:@")
    )


def _read_perfect_hash(index: pa.NativeFile) -> PerfectHash:
    return PerfectHash.from_bytes(index.read(int.from_bytes(index.read(8), "little")))
