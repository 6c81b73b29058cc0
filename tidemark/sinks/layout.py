"""A table layout that serves searches by any of several columns.

Rows are stored along a Z curve through the columns.  Every file then holds a
narrow range of each column, so the minima and maxima that Parquet keeps let a search
by any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sinks import tables

#: Bits of a column's place on the curve: its values are dealt to 2 ** BITS equal parts.
BITS = 5


def _part(value: Column, cuts: Sequence[float]) -> Column:
    """How many ``cuts`` lie at or below ``value``; none for null."""
    if not cuts:
        return F.lit(0)
    return F.when(value.isNull(), 0).otherwise(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value)))


def _place(part: Sequence[Column]) -> Column:
    """The bits of all parts taken in turn."""
    bits = [F.shiftleft(F.shiftright(p, bit).bitwiseAND(1), bit * len(part) + i)
            for i, p in enumerate(part) for bit in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def write_along_curve(rows: DataFrame, path: str, by: Sequence[str], file_rows: int = 5_000_000, least_files: int = 64) -> None:
    """Store ``rows`` as Parquet so that searches by any numeric column in ``by`` read a small part.

    Files hold about ``file_rows`` rows; a table too small for ``least_files`` of them gets smaller
    ones.  Nulls and NaN lie at the ends of the curve.
    """
    cuts = rows.approxQuantile(list(by), [i / 2 ** BITS for i in range(1, 2 ** BITS)], 0.005)
    names = [f"_part{i}" for i in range(len(by))]
    parts = {name: _part(F.col(column), values) for name, column, values in zip(names, by, cuts, strict=True)}
    files = max(least_files, rows.count() // file_rows)
    placed = rows.withColumns(parts).withColumn("_place", _place([F.col(n) for n in names])).drop(*names)
    tables.write_parquet(placed.repartitionByRange(files, "_place", *by).sortWithinPartitions("_place", *by).drop("_place"), path)
