"""Compression of vectors to short codes, with codebooks learned by dual-tree Lloyd rounds.

A vector is cut into equal parts, and every part position has a codebook.  The
code of a vector names the nearest entry for each of its parts.

A Lloyd round has to find the nearest entry of every part.  Parts and entries
both lie in trees of boxes.  Both trees are walked together: a pair of boxes that
is too far apart for any nearest entry is dropped with all that lies below it.
Once a single entry is left for a box of parts, the sum kept for that box goes to
the entry as a whole.  Only parts in leaves with several entries left are compared
one by one.  Bounds and distances are integers, so the codes are the same as those
of a comparison of everything with everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps per unit: a component ``x`` becomes the integer ``floor(SCALE * x)``.
SCALE = 256
#: Integers stop here (at components of 16,384), so squared distances fit in 64 bits.
LIMIT = 1 << 22
_NOWHERE = 1 << 25
#: Vectors whose parts form one tree, and parts in a leaf of it.
BLOCK, LEAF = 8192, 16


@dataclass(frozen=True)
class Codebooks:
    """Entries as integers, by part, entry and position within the part."""

    entries: np.ndarray
    #: Components of the vectors that have a code.
    width: int


class Tree:
    """Points halved at the median of their widest dimension until ``leaf`` of them are left.

    ``low``, ``high``, ``count`` and ``total`` hold the box, number and sum of the
    points of every node, level by level from the root.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        leaves = -(-len(points) // leaf)
        self.depth = (leaves - 1).bit_length()
        order = np.arange(leaf << self.depth)
        padded = points[np.minimum(order, len(points) - 1)]
        for level in range(self.depth):
            cells = order.reshape(1 << level, -1)
            inside = padded[cells]
            widest = np.argmax(inside.max(axis=1) - inside.min(axis=1), axis=1)
            along = np.take_along_axis(inside, widest[:, None, None], 2)[..., 0]
            order = np.take_along_axis(cells, np.argsort(along, axis=1, kind="stable"), 1).ravel()
        self.order = order
        #: Slots beyond the last point only fill up the leaves.
        self.real = order < len(points)
        self.points = padded[order]
        shape = (1 << self.depth, leaf, points.shape[1])
        filled = self.real[:, None]
        low = [np.where(filled, self.points, _NOWHERE).reshape(shape).min(axis=1)]
        high = [np.where(filled, self.points, -_NOWHERE).reshape(shape).max(axis=1)]
        total = [np.where(filled, self.points, 0).reshape(shape).sum(axis=1)]
        count = [self.real.reshape(shape[:2]).sum(axis=1)]
        for _ in range(self.depth):
            low.append(np.minimum(low[-1][::2], low[-1][1::2]))
            high.append(np.maximum(high[-1][::2], high[-1][1::2]))
            total.append(total[-1][::2] + total[-1][1::2])
            count.append(count[-1][::2] + count[-1][1::2])
        self.low, self.high, self.total, self.count = low[::-1], high[::-1], total[::-1], count[::-1]


def _halves(nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of each node, each with the node's partner."""
    return np.concatenate([2 * nodes, 2 * nodes + 1]), np.concatenate([others, others])


def _runs(nodes: np.ndarray) -> np.ndarray:
    """Where each node's pairs start."""
    return np.flatnonzero(np.diff(nodes, prepend=-1))


def nearest(parts: Tree, entries: Tree, n_entries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each slot of ``parts``, and each entry's number and sum of parts.

    Ties go to the entry with the lower number.
    """
    chosen = np.zeros(len(parts.order), np.int64)
    count = np.zeros(n_entries, np.int64)
    total = np.zeros((n_entries, parts.points.shape[1]), np.int64)
    level = split = 0
    node = entry = np.zeros(1, np.int64)
    while len(node):
        low, high = parts.low[level][node], parts.high[level][node]
        entry_low, entry_high = entries.low[split][entry], entries.high[split][entry]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(entry_high - low, high - entry_low)
        starts = _runs(node)
        sure = np.minimum.reduceat((reach * reach).sum(axis=1), starts)
        near = (gap * gap).sum(axis=1) <= np.repeat(sure, np.diff(starts, append=len(node)))
        near &= parts.count[level][node] > 0
        node, entry = node[near], entry[near]
        if split == entries.depth and len(node):
            starts = _runs(node)
            settled = np.diff(starts, append=len(node)) == 1
            whole, only = node[starts[settled]], entries.order[entry[starts[settled]]]
            chosen.reshape(1 << level, -1)[whole] = only[:, None]
            np.add.at(count, only, parts.count[level][whole])
            np.add.at(total, only, parts.total[level][whole])
            open_pairs = ~np.repeat(settled, np.diff(starts, append=len(node)))
            node, entry = node[open_pairs], entry[open_pairs]
            if level == parts.depth:
                break
        if split < entries.depth:
            entry, node = _halves(entry, node)
            split += 1
        if level < parts.depth:
            node, entry = _halves(node, entry)
            level += 1
        order = np.argsort(node, kind="stable")
        node, entry = node[order], entry[order]
    if len(node):
        leaf = len(parts.order) >> parts.depth
        slots = node[:, None] * leaf + np.arange(leaf)
        away = parts.points[slots] - entries.points[entry][:, None]
        # Distance and number in one integer: the least one has the lowest number among the nearest.
        ranked = (away * away).sum(axis=2) * n_entries + entries.order[entry][:, None]
        starts = _runs(node)
        best = np.minimum.reduceat(ranked, starts) % n_entries
        slots = slots[starts]
        chosen[slots] = best
        real = parts.real[slots]
        np.add.at(count, best[real], 1)
        np.add.at(total, best[real], parts.points[slots[real]])
    return chosen, count, total


def usable(vector: Column) -> Column:
    """Whether ``vector`` is there, and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _blocks(column: pa.Array, width: int, parts: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Integers of up to ``BLOCK`` vectors at a time, by vector, part and position; zeros fill the last part."""
    flat = np.asarray(column.flatten(), np.float64).reshape(-1, width)
    for low in range(0, len(flat), BLOCK):
        steps = np.clip(np.floor(flat[low:low + BLOCK] * SCALE), -LIMIT, LIMIT).astype(np.int64)
        steps = np.pad(steps, ((0, 0), (0, -width % parts)))
        yield slice(low, low + len(steps)), steps.reshape(len(steps), parts, -1)


def learn_codebooks(vectors: DataFrame, column: str, by: str, parts: int = 16, entries: int = 64,
                    rounds: int = 2) -> Codebooks | None:
    """Codebooks after ``rounds`` of Lloyd's algorithm over all usable vectors of ``column``.

    They start as the parts of the first ``entries`` vectors in the order of ``by``
    (null last).  An entry becomes the floor of the mean of its parts; one without
    parts stays.  Vectors must be as long as the first one to take part; None if
    there is no vector.  Only the codebooks pass through the driver.
    """
    kept = vectors.where(usable(F.col(column)) & (F.size(column) > 0)).select(F.col(column).alias("v"), F.col(by).alias("k"))
    ranked = kept.orderBy(F.asc_nulls_last("k"), "v")
    first = [row["v"] for row in ranked.limit(entries).collect()]
    if not first:
        return None
    width = len(first[0])
    kept = kept.where(F.size("v") == width)
    if any(len(v) != width for v in first):
        first = [row["v"] for row in ranked.where(F.size("v") == width).limit(entries).collect()]
    (_, start), = _blocks(pa.array(first), width, parts)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))
    deep = books.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(book, 1) for book in books]
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for _, steps in _blocks(batch.column(0), width, parts):
                for part, tree in enumerate(trees):
                    _, n, amount = nearest(Tree(steps[:, part], LEAF), tree, books.shape[1])
                    count[part] += n
                    total[part] += amount
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count.ravel()[used]), *[pa.array(total.reshape(-1, deep)[used, i]) for i in range(deep)]],
            ["place", "n", *[f"t{i}" for i in range(deep)]])

    fields = [f"t{i}" for i in range(deep)]
    schema = f"place long, n long, {', '.join(f'{name} long' for name in fields)}"
    for _ in range(rounds):
        found = (kept.select("v").mapInArrow(sums, schema).groupBy("place")
                 .agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in fields]).collect())
        books = books.copy()
        for row in found:
            books.reshape(-1, deep)[row["place"]] = np.array(row[2:]) // row["n"]
    return Codebooks(books, width)


def code_of(vector: Column, books: Codebooks) -> Column:
    """A struct of the ``code`` of ``vector`` and its ``error``; null if it can't have a code.

    The code has two hexadecimal digits for each part, the number of its nearest
    entry; the error is the sum of the squared distances to these.  Vectors that
    are not ``usable`` or have another length than the codebooks' have no code.
    """
    parts, n_entries, _ = books.entries.shape
    digits = np.array([f"{i:02x}" for i in range(n_entries)], "S2")

    def encode(column: pa.Array) -> pa.Array:
        there = column.is_valid()
        codes, errors = [], []
        trees = [Tree(book, 1) for book in books.entries]
        for _, steps in _blocks(column.drop_null(), books.width, parts):
            numbers, error = np.zeros(steps.shape[:2], np.int64), np.zeros(len(steps), np.int64)
            for part, tree in enumerate(trees):
                cells = Tree(steps[:, part], LEAF)
                chosen, _, _ = nearest(cells, tree, n_entries)
                numbers[cells.order[cells.real], part] = chosen[cells.real]
                away = steps[:, part] - books.entries[part][numbers[:, part]]
                error += (away * away).sum(axis=1)
            codes.append(digits[numbers].view(f"S{2 * parts}").ravel().astype(str))
            errors.append(error)
        found = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(codes) if codes else [], pa.string()),
             pa.array(np.concatenate(errors) if errors else [], pa.int64())], ["code", "error"])
        place = np.cumsum(np.asarray(there)) - 1
        return found.take(pa.array(place, mask=~np.asarray(there)))

    fits = usable(vector) & (F.size(vector) == books.width)
    return F.arrow_udf(encode, "struct<code:string,error:long>")(F.when(fits, vector))
