"""Word and shingle hashing over Arrow text columns, many documents at a time.

A word is a run of bytes other than space and 0x09-0x0D; A-Z is lower-cased. Both rules touch
ASCII bytes only, so they hold on UTF-8 bytes directly and no text is decoded. Hashes are 64-bit:
within one document or one pair of documents an accidental clash is negligible.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Separators that leave only runs of letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a fixed bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = (np.full(n, b & (2**64 - 1), np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its documents (NULL is empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """Content hash of each byte span of ``data``."""
    up, down = _powers(max(PIECE_BYTES, 1 << int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer into pieces of about PIECE_BYTES that end at white space or a document's end."""
    begin = 0
    while begin < len(data):
        end = min(begin + PIECE_BYTES, len(data))
        if end < len(data):
            doc_end = offsets[np.searchsorted(offsets, end, side="right") - 1]
            if doc_end > begin:
                end = int(doc_end)
            else:  # one document longer than a piece: stop at the next white space
                while end < len(data):
                    gap = np.flatnonzero(_IS_SPACE[data[end:end + 4096]])
                    if len(gap):
                        end += int(gap[0])
                        break
                    end = min(end + 4096, len(data))
                end = min(end, int(offsets[np.searchsorted(offsets, begin, side="right")]))
        yield begin, end
        begin = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of each document's words.

    ``separators`` marks the bytes between words; it must include white space.
    """
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, end in _pieces(data, offsets):
        part = data[begin:end]
        word = ~separators[part]
        inside = np.zeros(len(part) + 1, bool)  # a word goes on from the byte before
        inside[1:-1] = word[1:] & word[:-1]
        cuts = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        inside[cuts] = False
        starts = np.flatnonzero(word & ~inside[:-1])
        ends = np.flatnonzero(word & ~inside[1:]) + 1
        hashes.append(span_hashes(part, starts, ends, _LOWER_VALUE))
        firsts.append(starts + begin)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word, in the order of ``word_hashes``."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    first[borders], last[borders - 1] = inside[borders], inside[borders - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words per document, repeats included, and their offsets.

    A document with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    counts = np.diff(offsets)
    per_doc = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_offsets = np.concatenate([[0], np.cumsum(per_doc)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for j in range(size):
        total += padded[j:j + len(words)] * np.uint64(pow(_BASE, j + 1, 2**64))
    at = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], per_doc)
    out = total[at]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        out[out_offsets[short]] = n + sum(words[offsets[short] + j] * np.uint64(pow(_BASE, j + 1, 2**64)) for j in range(n))
    return mix(out), out_offsets


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one slice holds about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes in ascending order, end to end, and their offsets."""
    hashes, offsets = shingle_hashes(*word_hashes(*text_buffer(column)), size)
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        hashes[begin:end].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each document's stretch of ``values``, zero for an empty one."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[offsets[1:]] - total[offsets[:-1]]
