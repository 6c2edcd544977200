"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Fingerprints are compared exactly, one pair of tiles at a time. To avoid an all-pairs comparison,
the 64 bits are split into blocks. Two fingerprints within the radius differ in at most ``radius``
blocks, so they share at least one *bucket*: the fingerprints that match on a given subset of
blocks. Large buckets are split into tiles by popcount, and tile pairs whose popcounts differ by
more than the radius are skipped. This pruning introduces no false negatives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.expressions import prevent_pushdown, let
from cardsieve.llm.arrays import (
    flatten_values,
    value_lengths,
    map_slices,
    parent_indices,
)
from cardsieve.llm.documents import (
    document_key,
    deduplicate_by_key,
    unique_column_name,
    text_or_empty,
    split_words,
)
from cardsieve.operators.graphs import connected_components
from cardsieve.operators.skew import salted_join
from cardsieve.schema import require_columns
from cardsieve.session import parallelism
from cardsieve.sources.scratch import materialize, materialized

MAX_RADIUS = 10
MAX_MATCHING_BLOCKS = 4
_EDGES_PER_BATCH = 1 << 20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``key`` and 64-bit SimHash ``fingerprint``.

    ASCII letters are lowercased, and each run of ``shingle_words`` words is joined with spaces and
    hashed with XXH64 (seed 42); a shorter text forms a single shingle. A fingerprint bit is set if
    it is set in more than half of the hashes, so a text with no words has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashed = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, hashed).otherwise(F.array())

    words = split_words(
        F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    )
    hashed = documents.select(
        document_key(), prevent_pushdown(let(words, hash_shingles)).alias("hashes")
    )
    fingerprint = map_slices(_majority_bits, F.col("hashes"), "bigint")
    return hashed.select("key", fingerprint.alias("fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    tile_size: int = 512,
) -> DataFrame:
    """Find connected components of documents whose fingerprints differ in at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    the group), ``group_size``, the document's ``key`` and ``is_first``, which is true for exactly
    one document per group. Null text is treated as empty. A row with a null id is grouped normally,
    but can be first only if every id in its group is null, in which case ``component_id`` is null.
    Other columns are ignored, and empty input yields an empty result. ``tile_size`` affects
    performance only, not the result.
    """
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"a shingle needs a word, and the radius must lie in 0 to {MAX_RADIUS}"
        )
    require_columns(documents, "doc_id", "text")
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words).toDF("key", "node")
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    node_stats = fingerprints.groupBy("node").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    with materialized(node_stats) as nodes:
        with materialized(
            find_near_duplicate_edges(nodes.select("node"), radius, tile_size)
        ) as edges:
            components = connected_components(edges)
        joined = nodes.join(components, "node", "left")
        members = materialize(
            joined.withColumn("component", F.coalesce("component", "node"))
        )
    groups = members.groupBy("component").agg(
        F.min("first")["key"].alias("first"), F.sum("size").alias("group_size")
    )
    node_groups = salted_join(
        members.drop("first"), groups, ["component"], spread_by="node"
    )
    return salted_join(fingerprints, node_groups, ["node"], spread_by="key").select(
        "key.doc_id",
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        "key",
        (F.col("key") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the first row, with all columns, of each :func:`find_near_duplicate_groups` group."""
    representatives = find_near_duplicate_groups(
        documents, shingle_words, radius
    ).filter("is_first")
    key = unique_column_name(documents, "_key")
    keys_to_keep = (
        representatives.select(F.col("key").alias(key)).distinct().hint("shuffle_hash")
    )
    return (
        deduplicate_by_key(documents.withColumn(key, document_key()), key)
        .join(keys_to_keep, key)
        .drop(key)
    )


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges with the same connectivity as all pairs within radius.

    ``nodes`` must contain distinct fingerprints. Each task reduces its matching pairs to one edge
    per fingerprint, so a near-duplicate group never expands into all of its pairs.
    """
    masks = F.lit(build_block_masks(nodes.count(), radius, tile_size)).cast(
        "array<bigint>"
    )
    members = nodes.select("node", F.explode(masks).alias("mask")).select(
        "node",
        F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"),
        F.bit_count("node").alias("ones"),
    )
    layout = materialize(_build_tile_layout(members, radius, tile_size))
    is_split = F.col("n_tiles").isNotNull()
    tile = F.struct(
        "bucket",
        F.when(is_split, F.col("ones")).alias("ones"),
        F.pmod(F.xxhash64("node"), "n_tiles").alias("number"),
    )
    tiles = (
        salted_join(
            members, layout.drop("nearby"), ["bucket", "ones"], "left", spread_by="node"
        )
        .groupBy(tile.alias("tile"))
        .agg(F.collect_list("node").alias("left"))
    )
    tiles = materialize(
        tiles.filter((F.size("left") > 1) | F.col("tile.ones").isNotNull())
    )
    self_pairs = tiles.filter(F.size("left") > 1).select(
        "left", F.col("left").alias("right")
    )
    return self_pairs.union(_build_tile_pairs(tiles, layout)).mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "node bigint, neighbour bigint"
    )


def build_block_masks(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Build signed bitmasks such that any two fingerprints within the radius match on at least one.

    More matching blocks mean more masks but smaller buckets. Uses the fewest for which an average
    bucket fits in half a tile, up to ``MAX_MATCHING_BLOCKS``.
    """
    for n_matching in range(1, MAX_MATCHING_BLOCKS + 1):
        n_blocks = radius + n_matching
        if n_fingerprints >> (64 // n_blocks * n_matching) <= tile_size // 2:
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tile_layout(members: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Count tiles per popcount in oversized buckets and list those up to ``radius`` higher."""
    counts = members.groupBy("bucket", "ones").count()
    bucket_window = Window.partitionBy("bucket")
    radius_window = bucket_window.orderBy("ones").rangeBetween(0, radius)
    return (
        counts.withColumn("bucket_size", F.sum("count").over(bucket_window))
        .filter(F.col("bucket_size") > tile_size)
        .select("bucket", "ones", F.ceil(F.col("count") / tile_size).alias("n_tiles"))
        .withColumn(
            "nearby", F.collect_list(F.struct("ones", "n_tiles")).over(radius_window)
        )
    )


def _build_tile_pairs(tiles: DataFrame, layout: DataFrame) -> DataFrame:
    """Pair each bucket's tiles with popcounts within the radius, distributed across all tasks."""
    n_partitions = parallelism(tiles.sparkSession)

    def explode_tiles(popcount: Column, n_tiles: Column) -> Column:
        numbers = F.sequence(F.lit(0), n_tiles - 1)
        key_fields = [F.col("bucket"), popcount.alias("ones")]
        return F.explode(
            F.transform(numbers, lambda n: F.struct(*key_fields, n.alias("number")))
        )

    pairs = (
        layout.withColumn("tile", explode_tiles(F.col("ones"), F.col("n_tiles")))
        .repartition(n_partitions, "tile")
        .withColumn("other", F.explode("nearby"))
        .select(
            "tile",
            explode_tiles(F.col("other.ones"), F.col("other.n_tiles")).alias("partner"),
        )
        .filter(F.col("tile") < F.col("partner"))
    )
    split_tiles = tiles.filter(F.col("tile.ones").isNotNull())
    partner_tiles = split_tiles.toDF("partner", "right")
    return (
        pairs.join(split_tiles, "tile")
        .join(partner_tiles, "partner")
        .select("left", "right")
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = value_lengths(hashes)
    bin_offsets = 256 * parent_indices(counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        for byte in flatten_values(hashes).astype("<i8").view(np.uint8).reshape(-1, 8).T
    )
    set_bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    bits = np.packbits(2 * set_bit_counts > counts[:, None], axis=1, bitorder="little")
    return pa.array(bits.view("<i8").ravel())


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges, n_edges = [], 0
        for left, right in zip(
            _to_unsigned_tiles(batch["left"]), _to_unsigned_tiles(batch["right"])
        ):
            distance = np.bitwise_count(left[:, None] ^ right)
            rows, columns = np.nonzero((distance <= radius) & (distance > 0))
            edges.append(np.stack([left[rows], right[columns]]))
            n_edges += len(rows)
            if n_edges >= _EDGES_PER_BATCH:
                yield _reduce_to_spanning_edges(np.hstack(edges))
                edges, n_edges = [], 0
        if n_edges:
            yield _reduce_to_spanning_edges(np.hstack(edges))


def _to_unsigned_tiles(lists: pa.Array) -> list[np.ndarray]:
    return np.split(
        flatten_values(lists).view(np.uint64), np.cumsum(value_lengths(lists))[:-1]
    )


def _reduce_to_spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce a (2, n) edge array to one edge from each node to its component's smallest node."""
    nodes, endpoints = np.unique(pairs.view(np.int64), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes[non_roots], "neighbour": nodes[root[non_roots]]}
    )
