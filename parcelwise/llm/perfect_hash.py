"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelwise.llm.arrays import GOLDEN_RATIO_64, assign_hash_ranges
from parcelwise.llm.texts import Texts

_HASH_MULTIPLIER = int(GOLDEN_RATIO_64)
_UINT64_MASK = 2**64 - 1


class PerfectHash:
    """Maps n keys to their non-negative values in a table of exactly n slots, with one probe per lookup.

    Keys are hashed into small buckets. In descending size order, each bucket is assigned the first pilot value that
    maps all its keys to free slots. A single-key bucket stores its slot directly, encoded as a negative pilot.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        keys = pa.array(list(entries), pa.binary())
        size = len(entries)
        self._seed = next(
            seed
            for seed in count()
            if len(set(Texts.of(keys).hashes(seed).tolist())) == size
        )
        hashes = Texts.of(keys).hashes(self._seed)
        buckets = defaultdict(list)
        for bucket, key_hash in zip(
            assign_hash_ranges(hashes, size).tolist(), hashes.tolist()
        ):
            buckets[bucket].append(key_hash)
        self._pilots = np.zeros(size, np.int32)
        free_slots = set(range(size))
        for bucket, bucket_hashes in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            self._pilots[bucket] = (
                _allocate_slots(bucket_hashes, free_slots, size)
                if len(bucket_hashes) > 1
                else ~free_slots.pop()
            )
        order = np.argsort(self.slots(keys))
        self._keys = keys.take(order)
        self._values = np.array(list(entries.values()), np.int32)[order]

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        hashes = Texts.of(keys).hashes(self._seed)
        size = len(self._pilots)
        pilots = self._pilots[assign_hash_ranges(hashes, size)]
        return np.where(
            pilots < 0,
            ~pilots,
            _compute_slot(hashes, pilots.astype(np.uint64), size).astype(np.int64),
        )

    def lookup(self, keys: pa.Array) -> np.ndarray:
        """Return the value of each key, or -1 for unknown keys."""
        slots = self.slots(keys)
        return np.where(pc.equal(self._keys.take(slots), keys), self._values[slots], -1)


def _compute_slot(
    key_hash: int | np.ndarray, pilot: int | np.ndarray, size: int
) -> int | np.ndarray:
    mixed_hash = (
        (key_hash ^ (pilot * _HASH_MULTIPLIER & _UINT64_MASK)) * _HASH_MULTIPLIER
    ) & _UINT64_MASK
    return (mixed_hash >> 32) * size >> 32


def _allocate_slots(hashes: list[int], free_slots: set[int], size: int) -> int:
    for pilot in count():
        slots = {_compute_slot(key_hash, pilot, size) for key_hash in hashes}
        if len(slots) == len(hashes) and slots <= free_slots:
            free_slots -= slots
            return pilot
