"""A log-frequency Bloom filter: how often each of very many things occurred, in some 12 bits for a rare one.

Counts are rounded to levels that grow by half. A thing enters the filter once for each level up to its own, and a lookup
probes level after level until one is missing. So a count may come out too high now and then, but never a level too low.
The filter is cut into shards of bounded size, of which a task needs one at a time. They lie in the shared folder: tasks write
them there and read them from there, so none of them passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import mix
from quarry.session import fresh_dir
from quarry.sources.files import open_location

BLOCK_BITS = 1 << 21
BITS_PER_ENTRY = 12
PROBES = 4
GROWTH = 1.5
HELD_COUNTS = 1 << 21

#: The lowest count of each level, and the count that a level stands for (0 for level 0).
LOWEST = np.ceil(GROWTH ** np.arange(80)).astype(np.int64)
MIDDLE = np.concatenate([[0], (LOWEST[:-1] + LOWEST[1:] - 1) / 2])


def entries(n: Column) -> Column:
    """About how many entries the filter needs for things with the counts ``n``."""
    return F.coalesce(F.sum(F.floor(F.log(n) / float(np.log(GROWTH))) + 1), F.lit(0))


def _scaled(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (mix(hashes) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _position(rest: np.ndarray, level: int, probe: int) -> np.ndarray:
    return mix(rest + np.uint64((level * PROBES + probe + 1) << 32)) % np.uint64(BLOCK_BITS)


@dataclass(frozen=True)
class Layout:
    """Where things lie: ``place`` decides on the shard, the thing itself on the block within it."""

    shards: int
    blocks: int

    def shard_of(self, places: np.ndarray) -> np.ndarray:
        return _scaled(places + np.uint64(1), self.shards)

    def address(self, places: np.ndarray, things: np.ndarray) -> np.ndarray:
        """Number of the block, then 32 bits that tell the things in a block apart."""
        block = self.shard_of(places) * np.uint64(self.blocks) + _scaled(things + np.uint64(2), self.blocks)
        return block << np.uint64(32) | things & np.uint64(0xFFFFFFFF)


@dataclass
class Shard:
    """One part of the filter; ``bits`` has a row of bytes per block."""

    layout: Layout
    bits: np.ndarray

    def counts(self, things: np.ndarray) -> np.ndarray:
        """The rounded count of each thing whose place lies in this shard."""
        flat, rest = self.bits.reshape(-1), things & np.uint64(0xFFFFFFFF)
        base = _scaled(things + np.uint64(2), self.layout.blocks) * np.uint64(BLOCK_BITS)
        levels, left, level = np.zeros(len(things), np.int64), np.arange(len(things)), 0
        while len(left) and level < len(MIDDLE) - 1:
            for probe in range(PROBES):
                at = base[left] + _position(rest[left], level, probe)
                left = left[(flat[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            level += 1
            levels[left] = level
        return MIDDLE[levels]


@dataclass(frozen=True)
class StoredShard:
    """Where a shard lies in the shared folder."""

    layout: Layout
    number: int
    folder: str

    def load(self) -> Shard:
        """The shard itself, for use in a task; a worker keeps the last one it read."""
        return _loaded(self)


@lru_cache(maxsize=1)
def _loaded(stored: StoredShard) -> Shard:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    bits = np.zeros((stored.layout.blocks, BLOCK_BITS // 8), np.uint8)
    fs, inner = open_location(f"{stored.folder}/shard={stored.number}")
    for info in fs.get_file_info(pafs.FileSelector(inner, allow_not_found=True)):
        if not info.base_name.startswith((".", "_")):
            with fs.open_input_file(info.path) as f:
                for batch in pq.ParquetFile(f).iter_batches(batch_size=16):
                    for block, row in zip(batch.column("block").to_pylist(), batch.column("bits"), strict=True):
                        bits[block - stored.number * stored.layout.blocks] = np.frombuffer(row.as_buffer(), np.uint8)
    return Shard(stored.layout, bits)


def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, with their counts added up."""
    values, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[first], np.add.reduceat(counts, first)


def counted(values: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count values over many arrays; hand the counts on whenever there are many."""
    held, size = [], 0
    for part in values:
        if len(part):
            held.append(np.unique(part, return_counts=True))
            size += len(held[-1][0])
        if size > HELD_COUNTS:
            held = [merged(held)]
            if (size := len(held[0][0])) > HELD_COUNTS // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield merged(held)


def _filled(rest: np.ndarray, counts: np.ndarray) -> bytes:
    flags, levels = np.zeros(BLOCK_BITS, bool), np.searchsorted(LOWEST, counts, side="right")
    for level in range(int(levels.max(initial=0))):
        for probe in range(PROBES):
            flags[_position(rest[levels > level], level, probe)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make whole blocks from rows sorted by block, one block in memory at a time."""
    def row(block: int, held: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([_filled(*merged(held))])], ["block", "bits"])

    current, held = None, []
    for batch in batches:
        for i, block in enumerate(batch.column("block").to_pylist()):
            if block != current and held:
                yield row(current, held)
                held = []
            current = block
            held.append((np.frombuffer(batch.column("things")[i].as_buffer(), np.uint32).astype(np.uint64),
                         np.frombuffer(batch.column("counts")[i].as_buffer(), np.uint32).astype(np.int64)))
            if len(held) > 1 and sum(len(x) for x, _ in held[1:]) > HELD_COUNTS:
                held = [merged(held)]
    if held:
        yield row(current, held)


def build(rows: DataFrame, things: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]],
          n_entries: int, shard_bytes: int = 64 << 20) -> tuple[Layout, list[StoredShard]]:
    """Count what ``things`` finds in the batches of ``rows``, pairs of (places, things), and store the shards.

    The counts of a task travel as packed arrays, one for each block of the filter. A block has an even share of all
    distinct things, however often one of them occurs.
    """
    blocks = max(1, -(-n_entries * BITS_PER_ENTRY // BLOCK_BITS))
    shards = -(-blocks * BLOCK_BITS // (8 * shard_bytes))
    layout = Layout(shards, -(-blocks // shards))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, counts in counted(layout.address(*found) for found in things(batches)):
            block = (address >> np.uint64(32)).astype(np.int32)
            first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            split = lambda values: pa.array([x.tobytes() for x in np.split(values.astype(np.uint32), first[1:])])
            yield pa.RecordBatch.from_arrays([pa.array(block[first]), split(address & np.uint64(0xFFFFFFFF)), split(counts)],
                                             ["block", "things", "counts"])

    folder = fresh_dir(rows.sparkSession, "count-filter")
    (rows.mapInArrow(pack, "block int, things binary, counts binary").repartition("block").sortWithinPartitions("block")
     .mapInArrow(_fill, "block int, bits binary").withColumn("shard", F.floor(F.col("block") / layout.blocks))
     .write.partitionBy("shard").parquet(folder))
    return layout, [StoredShard(layout, number, folder) for number in range(layout.shards)]
