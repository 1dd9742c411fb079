"""A pair of Bloom filters that tells which hashes may occur more than once in a table.

The first filter holds the hashes seen once, the second those seen again. Each task
fills its own pair; two pairs merge by bits: what both have seen once has been seen
twice. The filters never miss a repeat. Their size is fixed, so they can be broadcast
whatever the size of the table; a table too large for them only gets more false suspects.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bits of each filter: 32 MB, for some hundred million distinct hashes.
FILTER_BITS = 1 << 28
SLICES = 64


def _bits(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    mask = np.uint64(bits - 1)
    return [hashes & mask, (hashes >> np.uint64(32)) & mask]


def _set(packed: np.ndarray, hashes: np.ndarray) -> None:
    for at in _bits(hashes, packed.size * 8):
        np.bitwise_or.at(packed, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def suspected(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been seen twice."""
    found = np.ones(hashes.size, bool)
    for at in _bits(hashes, packed.size * 8):
        found &= (packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
    return found


def _slices(once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    packed = [[zlib.compress(part, 1) for part in np.split(bits, SLICES)] for bits in (once, twice)]
    return pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), *(pa.array(p, pa.binary()) for p in packed)],
                                      ["slice", "once", "twice"])


def seen_twice(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
               bits: int = FILTER_BITS) -> np.ndarray:
    """The packed twice-seen filter of a table.

    ``hashes_of`` yields one array of distinct 64-bit hashes per row of a batch, so a
    hash counts as seen twice when two rows have it.
    """
    def fill(batches):
        seen = [h for batch in batches for h in hashes_of(batch)]
        if not seen:
            return
        hashes, times = np.unique(np.concatenate(seen), return_counts=True)
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        _set(once, hashes)
        _set(twice, hashes[times > 1])
        yield _slices(once, twice)

    def merge(batches):
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[k]), np.uint8) for k in ("once", "twice"))
                if row["slice"] in merged:
                    once0, twice0 = merged[row["slice"]]
                    once, twice = once | once0, twice | twice0 | once & once0
                merged[row["slice"]] = once, twice
        if merged:
            yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int32()),
                                              pa.array([zlib.compress(t, 1) for _, t in merged.values()], pa.binary())],
                                             ["slice", "twice"])

    parts = (rows.mapInArrow(fill, "slice int, once binary, twice binary").repartition(SLICES, "slice")
             .mapInArrow(merge, "slice int, twice binary").collect())
    found = {r["slice"]: np.frombuffer(zlib.decompress(r["twice"]), np.uint8) for r in parts}
    empty = np.zeros(bits // 8 // SLICES, np.uint8)
    return np.concatenate([found.get(i, empty) for i in range(SLICES)])
