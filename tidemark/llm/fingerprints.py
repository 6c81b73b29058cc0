"""Homomorphic fingerprints of documents as multisets of paragraphs.

Every paragraph is hashed to a wide vector of signs, and a document's
fingerprint is the sum of its paragraphs' vectors modulo a power of two.  So
the order of paragraphs plays no part, a paragraph is inserted or deleted by
adding or subtracting its vector, and the distance of two fingerprints
estimates in how many paragraphs the documents differ.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from tidemark.llm.bytetext import SPACE, text_buffer

LANES = 256
#: Most ranges that documents are sorted in; beyond that number ranges grow.
RANGES = 10_000
_ENDS = np.isin(np.arange(256), list(b".!?"))


def paragraph_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every paragraph.

    A paragraph ends after a line break, and after a full stop, exclamation or
    question mark that white space follows, so that texts written as one long
    line have several too.  One of white space alone is none.
    """
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    stop = data == 0x0A
    stop[:-1] |= _ENDS[data[:-1]] & SPACE[data[1:]]
    starts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], np.flatnonzero(stop) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ink = np.concatenate([np.zeros(1, np.int32), np.cumsum(~SPACE[data], dtype=np.int32)])
    filled = ink[ends] > ink[starts]
    starts, ends = starts[filled], ends[filled]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _vectors(parts: list[bytes]) -> np.ndarray:
    """A row of ``LANES`` signs for each paragraph."""
    digests = b"".join([hashlib.blake2b(part, digest_size=LANES // 8).digest() for part in parts])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(len(parts), LANES)
    return bits.astype(np.int8) * np.int8(2) - np.int8(1)


def fingerprint_column(column: pa.Array) -> np.ndarray:
    """A row of ``LANES`` 32-bit sums for each text; zeros for null and empty ones."""
    data, offsets = text_buffer(column)
    starts, ends, texts = paragraph_bounds(data, offsets)
    sums = np.zeros((len(column), LANES), np.uint32)
    raw = data.tobytes()
    low = 0
    while low < len(starts):
        # A bounded number of vectors at a time; a text may go on in the next lot.
        high = min(low + 20_000, len(starts))
        # White space around a paragraph doesn't count.
        parts = [raw[a:b].strip() for a, b in zip(starts[low:high].tolist(), ends[low:high].tolist(), strict=True)]
        own = texts[low:high]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        sums[own[first]] += np.add.reduceat(_vectors(parts), first, axis=0, dtype=np.int32).view(np.uint32)
        low = high
    return sums


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as binary: ``LANES`` little-endian 32-bit sums."""

    def sums_of(column: pa.Array) -> pa.Array:
        raw = fingerprint_column(column).astype("<u4").tobytes()
        return pa.array([raw[i:i + 4 * LANES] for i in range(0, len(raw), 4 * LANES)], pa.binary())

    return F.arrow_udf(sums_of, "binary")(text)


def _combine(a: Column, b: Column, sign: int) -> Column:
    def combined(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else
                         (np.frombuffer(x, "<u4") + np.uint32(sign % (1 << 32)) * np.frombuffer(y, "<u4"))
                         .astype("<u4").tobytes()
                         for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.binary())

    return F.arrow_udf(combined, "binary")(a, b)


def insert(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after the paragraphs behind ``part`` are added."""
    return _combine(whole, part, 1)


def delete(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after the paragraphs behind ``part`` are taken out."""
    return _combine(whole, part, -1)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two documents have in common, from 0 to 1.

    It is twice the common paragraphs over all of both; 1 for equal
    fingerprints, null if one is null.  The estimate of one pair errs by about
    ``sqrt(2 / LANES)``.
    """

    def share(left: pa.Array, right: pa.Array) -> pa.Array:
        filled = np.array(left.is_valid()) & np.array(right.is_valid())
        empty = bytes(4 * LANES)
        x, y = (np.frombuffer(b"".join([v or empty for v in c.to_pylist()]), "<i4").reshape(-1, LANES).astype(np.float64)
                for c in (left, right))
        gap = ((x - y) ** 2).sum(axis=1)
        size = (x ** 2).sum(axis=1) + (y ** 2).sum(axis=1)
        found = np.where(gap == 0, 1.0, np.clip(1 - gap / np.maximum(size, 1), 0, 1))
        return pa.array(found, pa.float64(), mask=~filled)

    return F.arrow_udf(share, "double")(a, b)


def in_descending_ranges(docs: DataFrame, rows: int = 2000) -> tuple[DataFrame, WindowSpec]:
    """``docs`` cut into ranges of about ``rows`` documents, and a window for each range in descending ``doc_id``.

    ``lead`` over the window gives every document values of the next one, with
    the largest ``doc_id`` after the smallest, because each range also holds the
    first document of the range after it.  These repeated rows have ``extra``
    true and are to be dropped after use.  Null ids count as smaller than all
    others, and equal ids follow a hash of their text.  Of the ids, the driver
    sees only the bounds of the ranges, ``RANGES`` at most.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    parts = min(RANGES, max(1, keyed.count() // rows))
    bounds = keyed.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    cuts = np.unique(np.array(bounds).astype(np.int64))

    def range_of(keys: pa.Array) -> np.ndarray:
        return len(cuts) - np.searchsorted(cuts, np.asarray(keys), "right")

    number = F.arrow_udf(lambda keys: pa.array(range_of(keys)), "long")("_key")
    found = keyed.select("_key", number.alias("_range")).groupBy("_range").agg(F.max("_key")).orderBy("_range").collect()
    ranges, firsts = (np.array([row[i] for row in found], np.int64) for i in (0, 1))

    def places(keys: pa.Array) -> pa.Array:
        own = range_of(keys)
        at = np.searchsorted(ranges, own)
        return pa.array([[a, b] if first else [a] for a, b, first in
                         zip(own, ranges[at - 1], firsts[at] == np.asarray(keys), strict=True)], pa.list_(pa.int64()))

    placed = (keyed.select("*", F.posexplode(F.arrow_udf(places, "array<long>")("_key")).alias("_copy", "_range"))
              .withColumn("extra", F.col("_copy") == 1).drop("_copy"))
    window = Window.partitionBy("_range").orderBy("extra", F.desc("_key"), F.xxhash64("text"))
    return placed, window
