"""Write a corpus as raw token ids and fetch its documents by key.

A store is a directory containing ``manifest.json`` and the data directory it references. The data
directory holds the files described in :mod:`cardsieve.llm.token_files` and ``keys``, a Parquet
table listing the documents. Tasks read and write the files directly, so the directory must be
accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, replace
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsieve.llm.arrays import (
    to_binary_array,
    value_lengths,
    lengths_to_offsets,
    find_runs,
    iter_slices,
)
from cardsieve.llm.documents import document_id, text_or_empty
from cardsieve.llm.memory import batches_up_to, returns_memory
from cardsieve.llm.token_files import IndexPartition, TokenStore, create_file, hash_keys
from cardsieve.llm.tokenizing import Encoder
from cardsieve.schema import has_column, require_columns
from cardsieve.sources import files

Batches = Iterator[pa.RecordBatch]

_TEXT_BYTES_AT_ONCE = 1 << 22
_IDS_AT_ONCE = 1 << 21
_KEY = "doc_id bigint, occurrence int"
_PLACE = f"{_KEY}, shard int, offset bigint, n_tokens bigint"
_FETCHED = f"{_KEY}, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    documents_per_shard: int = 100_000,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write a new store at ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is only needed on the driver. Every row is
    written. Null text is treated as empty and produces only ``end_id``. Null ids sort first, and
    rows with the same id are ordered by text. Other columns are ignored, and empty input gives an
    empty store. Task retries are idempotent, and the manifest is written last, so a failed job
    never publishes a store.
    """
    require_columns(documents, "doc_id", "text")
    spark = documents.sparkSession
    data_dir = f"data-{uuid.uuid4().hex}"
    if files.exists(spark, _manifest_path(path)):
        raise FileExistsError(f"{path} already holds a token store")
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit an unsigned 32-bit integer")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    store = TokenStore(files.qualify_path(spark, f"{path}/{data_dir}"), id_type)

    n_shards = max(
        spark.sparkContext.defaultParallelism, documents.count() // documents_per_shard
    )
    occurrence = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    written_locations = (
        documents.select(document_id(), text_or_empty())
        .repartitionByRange(n_shards, "doc_id")
        .withColumn("occurrence", occurrence)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(
            lambda batches: _write_shard(batches, store, definition, end_id), _PLACE
        )
    )
    with batches_up_to(spark, _TEXT_BYTES_AT_ONCE):
        written_locations.write.parquet(_keys_table_path(store))

    locations = _read_keys_table(spark, store)
    shard_sizes = _to_file_sizes(
        locations.groupBy("shard").agg(F.sum("n_tokens")), n_shards
    )
    partitions = locations.withColumn("part", _index_partition_id(n_shards)).groupBy(
        "part"
    )
    key_counts = partitions.applyInArrow(
        lambda rows: _write_index(rows, store), "part int, n_keys bigint"
    )
    store = replace(
        store, shard_sizes=shard_sizes, index_sizes=_to_file_sizes(key_counts, n_shards)
    )
    files.publish_text(
        spark, _manifest_path(path), json.dumps(asdict(store) | {"folder": data_dir})
    )
    return store


def open_token_store(spark: SparkSession, path: str) -> TokenStore:
    """Open the token store at ``path``, even if it was originally written elsewhere."""
    if not files.exists(spark, _manifest_path(path)):
        raise FileNotFoundError(f"there is no token store at {path}")
    manifest = json.loads(files.read_text(spark, _manifest_path(path)))
    data_uri = files.qualify_path(spark, f"{path}/{manifest['folder']}")
    sizes = tuple(manifest["shard_sizes"]), tuple(manifest["index_sizes"])
    return TokenStore(data_uri, manifest["id_type"], *sizes)


def read_stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the ``doc_id`` and ``occurrence`` of every stored document."""
    return _read_keys_table(spark, store).select("doc_id", "occurrence")


def fetch_documents(keys: DataFrame, store: TokenStore) -> DataFrame:
    """Look up ``keys`` in the index and read the matching documents, dropping unknown keys.

    ``keys`` must have ``doc_id`` and may have ``occurrence``. Returns both columns, ``start`` (the
    document's global token offset), ``n_tokens``, and ``ids`` as little-endian 32-bit integers.
    """
    occurrence = F.col("occurrence") if has_column(keys, "occurrence") else F.lit(None)
    return (
        keys.select(
            document_id(),
            F.coalesce(occurrence.cast("int"), F.lit(0)).alias("occurrence"),
        )
        .withColumn("part", _index_partition_id(len(store.index_sizes)))
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(lambda batches: _look_up_keys(batches, store), _PLACE)
        .repartition(len(store.shard_sizes), "shard")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(lambda batches: _read_documents(batches, store), _FETCHED)
    )


def _manifest_path(path: str) -> str:
    return f"{path}/manifest.json"


def _keys_table_path(store: TokenStore) -> str:
    return f"{unquote(store.folder)}/keys"


def _read_keys_table(spark: SparkSession, store: TokenStore) -> DataFrame:
    return spark.read.schema(_PLACE).parquet(files.escape_glob(_keys_table_path(store)))


def _to_file_sizes(sizes: DataFrame, n_files: int) -> tuple[int, ...]:
    """Collect (file id, size) rows into a tuple indexed by file id, with 0 for unwritten files."""
    size_by_id = dict(sizes.collect())
    return tuple(
        size_by_id.get(file_id, 0)
        for file_id in range(max([n_files - 1, *size_by_id]) + 1)
    )


def _index_partition_id(n_parts: int) -> Column:
    @F.arrow_udf("int")
    def get_partition_id(doc_id: pa.Array, occurrence: pa.Array) -> pa.Array:
        _, fingerprints = hash_keys(
            pa.record_batch({"doc_id": doc_id, "occurrence": occurrence})
        )
        return pa.array((fingerprints % n_parts).astype(np.int32))

    return get_partition_id("doc_id", "occurrence")


@returns_memory
def _write_shard(
    batches: Batches, store: TokenStore, definition: str, end_id: int
) -> Batches:
    for shard_id, group in _group_sorted_batches(batches, "shard"):
        encoder, n_written = Encoder(definition), 0
        with create_file(store.shard_file(shard_id)) as file:
            for batch in group:
                for rows in iter_slices(
                    value_lengths(batch["text"]), _TEXT_BYTES_AT_ONCE
                ):
                    token_ids, counts = encoder.encode(batch["text"][rows])
                    file.write(
                        np.insert(
                            token_ids.astype(store.id_type), np.cumsum(counts), end_id
                        )
                    )
                    offsets = n_written + lengths_to_offsets(counts + 1)
                    n_written = offsets[-1]
                    location_columns = {"offset": offsets[:-1], "n_tokens": counts + 1}
                    yield _with_keys(
                        batch[rows], shard=batch["shard"][rows], **location_columns
                    )


def _write_index(locations: pa.Table, store: TokenStore) -> pa.Table:
    with create_file(store.index_file(locations["part"][0].as_py())) as file:
        file.write(IndexPartition.build(locations).to_bytes())
    return pa.table({"part": locations["part"][:1], "n_keys": [len(locations)]})


def _look_up_keys(batches: Batches, store: TokenStore) -> Batches:
    for partition_id, group in _group_sorted_batches(batches, "part"):
        if store.index_sizes[partition_id]:
            index = store.read_index(partition_id)
            for keys in group:
                entries, found = index.look_up(keys)
                n_tokens = entries["n_tokens"].astype(np.int64)
                location_columns = {
                    "shard": entries["shard"],
                    "offset": entries["offset"],
                }
                yield _with_keys(keys, **location_columns, n_tokens=n_tokens).filter(
                    found
                )


@returns_memory
def _read_documents(batches: Batches, store: TokenStore) -> Batches:
    shard_starts = lengths_to_offsets(store.shard_sizes)
    for shard_id, group in _group_sorted_batches(batches, "shard"):
        for locations in group:
            offsets = locations["offset"].to_numpy()
            counts = locations["n_tokens"].to_numpy()
            for rows in iter_slices(counts, _IDS_AT_ONCE):
                token_ids = store.read_ids(
                    shard_id, offsets[rows], counts[rows]
                ).astype("<u4")
                yield _with_keys(
                    locations[rows],
                    start=shard_starts[shard_id] + offsets[rows],
                    n_tokens=counts[rows],
                    ids=to_binary_array(token_ids, counts[rows]),
                )


def _with_keys(
    keys: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": keys["doc_id"], "occurrence": keys["occurrence"], **columns}
    )


def _group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Group batches already sorted by ``column`` into (value, batches) pairs."""
    slices = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(*find_runs(batch[column].to_numpy()))
    )
    return groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())
