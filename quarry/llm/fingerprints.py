"""Document fingerprints from Lempel-Ziv phrases.

Each text is parsed into the phrases that an LZ78 compressor would put in its dictionary. Texts that
compress each other well share phrases, so the overlap of the phrase sets, estimated from minimum-hash
signatures, is a likeness in the sense of compression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import mix, span_hashes

SIGNATURE_SIZE = 64
_SALTS = mix(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)) | np.uint64(1)


def phrase_ends(data: bytes, known: set[bytes] | None = None, begin: int = 0) -> list[int]:
    """Where each dictionary phrase from ``begin`` on ends: the shortest stretch that is not yet in the dictionary.

    ``known`` is the dictionary so far, with the empty phrase; new phrases are added to it. Every phrase but its last
    byte is a phrase too, so the search may start at any length: it starts at the length of the phrase before and
    moves to where known turns into new. The last phrase may be a known one.
    """
    known = {b""} if known is None else known
    ends, size, end = [], 1, len(data)
    while begin < end:
        if data[begin:begin + size] in known:
            size += 1
            while begin + size <= end and data[begin:begin + size] in known:
                size += 1
        else:
            while data[begin:begin + size - 1] not in known:
                size -= 1
        known.add(data[begin:begin + size])
        begin = min(begin + size, end)
        ends.append(begin)
    return ends


def _lowered(least: np.ndarray, data: bytes, begin: int, ends: list[int]) -> np.ndarray:
    """The minimum hashes ``least``, lowered by the phrases of ``data`` from ``begin`` to each of ``ends``."""
    if not ends:
        return least
    cuts = np.array([begin, *ends]) - begin
    hashes = span_hashes(np.frombuffer(data, np.uint8)[begin:], cuts[:-1], cuts[1:])
    for k in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[k:k + 4096, None] * _SALTS).min(axis=0))
    return least


class Fingerprint:
    """A text's phrases up to a cut, from which the text and others with the same start are fingerprinted."""

    def __init__(self, text: str, cut: int):
        head = text[:cut].encode()
        self.known = {b""}
        ends = phrase_ends(head, self.known)
        if ends:  # the last phrase may go on beyond the cut
            last = ends.pop()
            if len(self.known) == len(ends) + 2:
                self.known.remove(head[ends[-1] if ends else 0:last])
        self.begin = ends[-1] if ends else 0
        self.least = _lowered(np.full(SIGNATURE_SIZE, 2**64 - 1, np.uint64), head, 0, ends)

    def of(self, text: str) -> np.ndarray:
        """The smallest of each of SIGNATURE_SIZE hashes over the phrases of a text that starts like the first one.

        Each is kept as 16 bits; an empty text has zeros.
        """
        if not text:
            return np.zeros(SIGNATURE_SIZE, np.uint16)
        data = text.encode()
        least = _lowered(self.least, data, self.begin, phrase_ends(data, self.known.copy(), self.begin))
        return np.maximum(mix(least) >> np.uint64(48), 1).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated overlap of two phrase sets, 0 to 1; two empty texts are alike."""
    return float((a == b).mean())


def _edited(text: str, following: str) -> str:
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of stretch; the guests that end a stretch only serve the row before them."""
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before = None
    for batch in batches:
        out = []
        for stretch, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("stretch", "guest", "doc_id", "text")), strict=True):
            if guest and before and (before[0] != stretch or before[1]):
                continue  # more rows with the first id of the next stretch
            start = Fingerprint(text, len(text) - len(text) // 4)
            own = start.of(text)
            if before and before[0] == stretch:
                _, _, last_id, last_text, last_start, last = before
                edited = _edited(last_text, text)
                changed = last_start.of(edited)
                out.append((last_id, len(last_text), edited, last.tobytes().hex(), changed.tobytes().hex(),
                            likeness(last, changed), likeness(last, own)))
            before = stretch, guest, doc_id, text, start, own
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), _TYPES, strict=True)], names)


_TYPES = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()


def compare_with_next(docs: DataFrame, stretch_rows: int = 1000, most_stretches: int = 10_000) -> DataFrame:
    """Fingerprint each text, and an edited one whose last quarter comes from the next document's start.

    ``docs`` needs ``doc_id`` and ``text`` (NULL: empty). Documents follow each other by ascending doc_id (NULL
    first, equal ids by text), and the first follows the last. They are dealt out in stretches of neighbouring
    ids; the first document of each stretch is also sent, as a guest, to the end of the stretch before, so
    every text meets its successor and a task reads its rows in one pass. Columns: ``doc_id``, ``n_chars``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e19)).alias("place"))
    stretches = min(max(docs.count() // stretch_rows, 1), most_stretches)
    cuts = sorted(set(docs.approxQuantile("place", [k / stretches for k in range(1, stretches)], 0.2 / stretches))) if stretches > 1 else []
    bucketizer = Bucketizer(splits=[-float("inf"), *cuts, float("inf")] if cuts else [-float("inf"), 0.0, float("inf")],
                            inputCol="place", outputCol="stretch")
    placed = bucketizer.transform(docs)
    firsts = placed.groupBy("stretch").agg(F.min("place").alias("place")).orderBy("stretch").collect()
    if not firsts:
        return docs.mapInArrow(_compare, _SCHEMA)
    guests = spark.createDataFrame([(row.place, firsts[i - 1].stretch) for i, row in enumerate(firsts)], "place double, visits double")
    both = F.array(F.struct("stretch", F.lit(False).alias("guest")), F.struct(F.col("visits").alias("stretch"), F.lit(True).alias("guest")))
    rows = (placed.join(F.broadcast(guests), "place", "left").select("doc_id", "text", F.explode(both).alias("to"))
            .where("to.stretch is not null").select("to.stretch", "to.guest", "doc_id", "text"))
    return rows.repartition("stretch").sortWithinPartitions("stretch", "guest", "doc_id", "text").mapInArrow(_compare, _SCHEMA)


_SCHEMA = ("doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
