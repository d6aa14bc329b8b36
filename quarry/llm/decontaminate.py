"""Benchmark decontamination: find documents that hold a test item, however long the document is.

Items are partitioned by size. An item's sketch is its smallest shingle hashes (a bottom-k MinHash),
with k set by its size partition so that a text holding the required share of the item must hold
one of the k as well. Documents that hit a sketch are verified by exact shingle containment. Items shorter than a
shingle are looked up whole, among all runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.tokens import SHINGLE_WORDS, shingle_hashes, shingle_sets, slices, text_buffer, word_hashes

TABLE_BITS = 22


class ItemBlock:
    """Shingle sets and sketches of a bounded number of test items (id, words, shingles), ready for look-ups."""

    def __init__(self, items: list[tuple[int | None, int, np.ndarray]], percent: int):
        self.ids = pa.array([i for i, _, _ in items], pa.int64())
        self.sizes = np.array([len(g) for _, _, g in items])
        self.percent = percent
        words = np.array([n for _, n, _ in items])
        whole = np.flatnonzero(words >= SHINGLE_WORDS)
        partition_top = 2 ** np.ceil(np.log2(self.sizes + 1)).astype(int) - 1
        spare = partition_top * (100 - percent) // 100 + 1
        self.table = np.zeros(1 << TABLE_BITS, bool)
        for i in whole:  # grams are ascending, so the first k are the smallest
            self.table[items[i][2][:spare[i]] >> np.uint64(64 - TABLE_BITS)] = True
        self.grams, self.owners = self._by_gram(items, whole)
        self.short = {int(n): self._by_gram(items, np.flatnonzero(words == n)) for n in np.unique(words[words < SHINGLE_WORDS])}

    @staticmethod
    def _by_gram(items: list, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All shingles of the chosen items in ascending order, and the item of each."""
        grams = np.concatenate([np.zeros(0, np.uint64), *(items[i][2] for i in chosen)])
        owners = np.repeat(chosen, [len(items[i][2]) for i in chosen])
        order = np.argsort(grams, kind="stable")
        return grams[order], owners[order]

    def search(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item index, shared shingles) of every item contained in a row of a text column."""
        words, ends = word_hashes(*text_buffer(column))
        grams, offsets = shingle_hashes(words, ends)
        probable = np.flatnonzero(self.table[grams >> np.uint64(64 - TABLE_BITS)])
        rows, found = np.unique(np.searchsorted(offsets, probable, side="right") - 1), [(np.zeros(0, np.int64),) * 3]
        for row in rows:
            at, _ = _matches(self.grams, np.unique(grams[offsets[row]:offsets[row + 1]]))
            shared = np.bincount(self.owners[at], minlength=len(self.ids))
            items = np.flatnonzero((shared * 100 >= self.sizes * self.percent) & (shared > 0))
            found.append((np.full(len(items), row), items, shared[items]))
        for n, (short, owners) in self.short.items():
            grams, offsets = shingle_hashes(words, ends, n)
            at, where = _matches(short, grams)
            hits = np.unique(np.column_stack([np.searchsorted(offsets, where, side="right") - 1, owners[at]]), axis=0)
            found.append((hits[:, 0], hits[:, 1], np.ones(len(hits), np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matches(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal entries of an ascending table and of ``values``, as positions in both."""
    low = np.searchsorted(table, values)
    n = np.searchsorted(table, values, side="right") - low
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()), np.repeat(np.arange(len(values)), n)


def _item_blocks(benchmark: DataFrame, percent: int, block_shingles: int) -> Iterator[ItemBlock]:
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, ends = word_hashes(*text_buffer(batch.column("text")))
            flat, offsets = shingle_sets(batch.column("text"))
            sets = [flat[begin:end] for begin, end in zip(offsets[:-1], offsets[1:], strict=True)]
            for i in np.flatnonzero(np.diff(ends) < SHINGLE_WORDS):
                run = words[ends[i]:ends[i + 1]]
                sets[i] = shingle_hashes(run, np.array([0, len(run)]), max(len(run), 1))[0]
            yield pa.RecordBatch.from_arrays([batch.column("item_id").cast(pa.int64()), pa.array(np.diff(ends)),
                                              pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["item_id", "words", "grams"])

    block, held = [], 0
    for row in benchmark.select("item_id", "text").mapInArrow(grams, "item_id long, words long, grams array<long>").toLocalIterator():
        if row.grams:
            block.append((row.item_id, row.words, np.array(row.grams, np.int64).view(np.uint64)))
            held += len(row.grams)
        if held >= block_shingles:
            yield ItemBlock(block, percent)
            block, held = [], 0
    if block:
        yield ItemBlock(block, percent)


def contained_items(docs: DataFrame, benchmark: DataFrame, percent: int = 80, block_shingles: int = 1 << 20) -> DataFrame:
    """One row per document and test item whose shingles it holds to ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. Columns: ``doc_id``,
    ``item_id``, ``shared``, ``item_shingles``. Items are matched in blocks of about ``block_shingles`` shingles,
    each broadcast and held against all documents, so any number of items is searched in full. An item with
    fewer than five words counts as one shingle and is found wherever its words stand in that order. An item or text
    without words matches nothing; a NULL item_id stays NULL.
    """
    context, schema, out = docs.sparkSession.sparkContext, "doc_id long, item_id long, shared long, item_shingles long", None
    for block in _item_blocks(benchmark, percent, block_shingles):
        sent = context.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                rows, items, shared = sent.value.search(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()).take(pa.array(rows)), sent.value.ids.take(pa.array(items)),
                     pa.array(shared), pa.array(sent.value.sizes[items])], ["doc_id", "item_id", "shared", "item_shingles"])

        found = docs.select("doc_id", "text").mapInArrow(search, schema)
        out = found if out is None else out.union(found)
    return docs.sparkSession.createDataFrame([], schema) if out is None else out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80, block_shingles: int = 1 << 20) -> DataFrame:
    """The documents that hold no test item, with all their columns; text never leaves its task."""
    context = docs.sparkSession.sparkContext
    for block in _item_blocks(benchmark, percent, block_shingles):
        sent = context.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[sent.value.search(batch.column("text"))[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
