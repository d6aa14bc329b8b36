"""Bloom filters over 64-bit hashes, built by Spark block by block and probed with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import mix

BLOCK_BITS = 1 << 18


class BloomFilter:
    """A filter cut into blocks: every probe of an item falls into the item's own block."""

    def __init__(self, bits: np.ndarray, probes: int):
        self.bits, self.probes = bits, probes

    def contains(self, items: np.ndarray) -> np.ndarray:
        """Whether each item may have been added; never false for one that was."""
        blocks = len(self.bits) * 8 // BLOCK_BITS
        base = block_of(items, blocks).astype(np.uint64) * np.uint64(BLOCK_BITS)
        found, left = np.ones(len(items), bool), np.arange(len(items))
        for k in range(self.probes):
            at = base[left] + _position(items[left], k)
            hit = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            found[left[~hit]] = False
            left = left[hit]
        return found


def block_of(items: np.ndarray, blocks: int) -> np.ndarray:
    return ((mix(items + np.uint64(1)) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int32)


def _position(items: np.ndarray, probe: int) -> np.ndarray:
    return mix(items ^ np.uint64(0xA5A5A5A5 + (probe << 40))) % np.uint64(BLOCK_BITS)


def build_filter(items: DataFrame, column: str, n_items: int, bits_per_item: int = 20, probes: int = 8,
                 max_bytes: int = 64 << 20) -> BloomFilter:
    """A filter of the long ``column`` of ``items``.

    Spark deals the items out by block and each task sets whole blocks, so only the finished bits,
    never more than ``max_bytes``, reach the driver. Beyond that size the filter answers yes more
    often; callers must stay correct when it does.
    """
    blocks = int(np.clip(-(-n_items * bits_per_item // BLOCK_BITS), 1, max_bytes * 8 // BLOCK_BITS))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item = batch.column(0).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(block_of(item.view(np.uint64), blocks)), batch.column(0)],
                                             ["block", "item"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            block, item = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for b in np.unique(block):
                flags = made.setdefault(int(b), np.zeros(BLOCK_BITS // 8, np.uint8))
                fresh = np.zeros(BLOCK_BITS, bool)
                for k in range(probes):
                    fresh[_position(item[block == b], k)] = True
                flags |= np.packbits(fresh, bitorder="little")
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(list(made), pa.int32()),
                                              pa.array([x.tobytes() for x in made.values()])], ["block", "bits"])

    numbered = items.select(column).where(F.col(column).isNotNull()).mapInArrow(number, "block int, item long")
    bits = np.zeros(blocks * BLOCK_BITS // 8, np.uint8)
    for row in numbered.repartition("block").mapInArrow(fill, "block int, bits binary").toLocalIterator():
        begin = row.block * BLOCK_BITS // 8
        bits[begin:begin + BLOCK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return BloomFilter(bits, probes)
