"""Token store file formats and constant-time document lookup.

- ``shard-N.ids``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Taken in order of N, the shards hold all documents sorted by ascending id. They can be read
  directly with ``numpy.memmap``.
- ``index-N.mph``: a minimal perfect hash table of the keys whose fingerprint modulo the partition
  count is N. It holds one ``PILOT_DTYPE`` per key, followed by one ``ENTRY_DTYPE`` per key. Unknown
  keys also hash to a slot, so each entry stores a fingerprint to reject them.

A key consists of a ``doc_id`` and an ``occurrence``, the zero-based row number within that id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from cardsieve.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, find_runs, mix64
from cardsieve.llm.perfect_hash import bucket_indices, find_pilots, slot_indices

PILOT_DTYPE = np.dtype("<i4")
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("n_tokens", "<u4"), ("offset", "<i8")]
)


@dataclass(frozen=True)
class TokenStore:
    """A token store's directory URI, token id dtype, and per-file token or key counts."""

    folder: str
    id_type: str
    shard_sizes: tuple[int, ...] = ()
    index_sizes: tuple[int, ...] = ()

    def shard_file(self, shard_id: int) -> str:
        """Return the URI of a shard file. Empty shards have no file."""
        return f"{self.folder}/shard-{shard_id:06d}.ids"

    def index_file(self, partition_id: int) -> str:
        """Return the URI of an index partition file. Empty partitions have no file."""
        return f"{self.folder}/index-{partition_id:06d}.mph"

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three small reads."""
        key = {
            "doc_id": pa.array([doc_id], pa.int64()),
            "occurrence": pa.array([occurrence]),
        }
        hashes, (fingerprint,) = hash_keys(pa.record_batch(key))
        partition_id = int(fingerprint) % len(self.index_sizes)
        if not (n_keys := self.index_sizes[partition_id]):
            return None
        with _open(self.index_file(partition_id)) as file:
            pilot = _read_array(
                file,
                PILOT_DTYPE,
                bucket_indices(hashes, n_keys)[0] * PILOT_DTYPE.itemsize,
                1,
            )
            entry_offset = (
                n_keys * PILOT_DTYPE.itemsize
                + slot_indices(hashes, pilot, n_keys)[0] * ENTRY_DTYPE.itemsize
            )
            entry = _read_array(file, ENTRY_DTYPE, entry_offset, 1)
        if entry["fingerprint"][0] != fingerprint:
            return None
        return self.read_ids(entry["shard"][0], entry["offset"], entry["n_tokens"])

    def read_ids(
        self, shard_id: int, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Read and concatenate ranges of a shard, coalescing adjacent ranges into one request."""
        dtype = np.dtype(self.id_type)
        run_starts, _ = find_runs(offsets - lengths_to_offsets(counts)[:-1])
        requests = zip(
            offsets[run_starts] * dtype.itemsize, np.add.reduceat(counts, run_starts)
        )
        with _open(self.shard_file(shard_id)) as file:
            return np.concatenate(
                [_read_array(file, dtype, *request) for request in requests]
            )

    def read_index(self, partition_id: int) -> IndexPartition:
        """Load an entire index partition for batch lookups. The partition must not be empty."""
        n_keys = self.index_sizes[partition_id]
        with _open(self.index_file(partition_id)) as file:
            pilots = _read_array(file, PILOT_DTYPE, 0, n_keys)
            return IndexPartition(
                pilots, _read_array(file, ENTRY_DTYPE, pilots.nbytes, n_keys)
            )


@dataclass(frozen=True)
class IndexPartition:
    """An index partition, stored as a minimal perfect hash table."""

    pilots: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, locations: pa.Table) -> IndexPartition:
        """Build a table mapping distinct keys to their ``shard``, ``offset`` and ``n_tokens``."""
        hashes, fingerprints = hash_keys(locations)
        partition = cls(
            find_pilots(hashes).astype(PILOT_DTYPE), np.empty(len(hashes), ENTRY_DTYPE)
        )
        slots = partition._slots(hashes)
        partition.entries["fingerprint"][slots] = fingerprints
        for field in ("shard", "n_tokens", "offset"):
            partition.entries[field][slots] = locations[field].to_numpy()
        return partition

    def look_up(self, keys: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry in each key's slot and a mask of which fingerprints match."""
        hashes, fingerprints = hash_keys(keys)
        entries = self.entries[self._slots(hashes)]
        return entries, entries["fingerprint"] == fingerprints

    def to_bytes(self) -> bytes:
        """Serialise the partition to the index file format."""
        return self.pilots.tobytes() + self.entries.tobytes()

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        n_keys = len(self.pilots)
        return slot_indices(hashes, self.pilots[bucket_indices(hashes, n_keys)], n_keys)


def hash_keys(keys: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent hashes per key: the slot hash and the fingerprint.

    Both are collision-free among keys with the same ``occurrence``.
    """
    doc_ids = keys["doc_id"].fill_null(0).to_numpy().view(np.uint64)
    has_id = keys["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    salt = keys["occurrence"].to_numpy().astype(np.uint64) * 2 + has_id
    return mix64(mix64(doc_ids) + salt), mix64(mix64(doc_ids + GOLDEN_GAMMA) + salt)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a unique temporary file, then rename it so ``uri`` never holds a partial file."""
    file_system, path = FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_name = f"_draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(f"{parent_dir}/{temp_name}") as stream:
        yield stream
    file_system.move(f"{parent_dir}/{temp_name}", path)


def _open(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, count
    )
