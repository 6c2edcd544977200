"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

n distinct hashes are partitioned into n buckets. Each bucket has a *pilot* that maps its hashes to
the n slots without collisions, so a lookup reads a single pilot regardless of n.
"""

from __future__ import annotations

import numpy as np

from cardsieve.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64


def bucket_indices(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return each hash's bucket, which is its index into the ``n`` pilots."""
    return (mix64(hashes) % np.uint64(n)).astype(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """Return each hash's slot. A positive pilot is a hash seed; a negative one encodes the slot."""
    seeded = mix64(hashes + GOLDEN_GAMMA * pilots.astype(np.uint64)) % np.uint64(n)
    return np.where(pilots < 0, ~pilots, seeded.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map the distinct unsigned ``hashes`` one-to-one onto the slots.

    The largest buckets are placed first, while most slots are free. Each seed is tried on all
    pending buckets of one size in a vectorized step. Single-hash buckets fill the remaining slots.
    """
    n = len(hashes)
    if len(np.unique(hashes)) < n:
        raise ValueError("the hashes of the keys must all differ")
    buckets = bucket_indices(hashes, n)
    sizes = np.bincount(buckets, minlength=n)
    by_bucket = hashes[np.argsort(buckets)]
    starts = lengths_to_offsets(sizes)
    pilots = np.zeros(n, np.int32)
    is_free = np.ones(n, bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pilots[pending] += 1
            bucket_hashes = by_bucket[starts[pending, None] + np.arange(size)]
            slots = slot_indices(bucket_hashes, pilots[pending, None], n)
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first_occurrence & is_free[slots]).all(axis=1)
            is_free[slots[collision_free]] = False
            pending = pending[~collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
