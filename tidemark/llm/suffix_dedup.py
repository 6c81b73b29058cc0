"""Removal of long byte strings that occur earlier in the corpus.

A byte is removed if a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or further up in the same one.
Strings are judged on the input and never cross documents.

Suffixes are sorted to bring equal strings together, but not all of them.  In
every window of ``length`` bytes the seed (a shorter substring) with the smallest
hash is the window's anchor, and consecutive windows with the same anchor form a
run.  Equal windows have equal anchors, so only the suffixes that start at
anchors are sorted.  Each is spelled in two tokens: the hash of its seed, and the
hash of all bytes of its run.

* Suffixes are dealt to ranges by sampled splitters on the first token.
* Each range sorts its suffixes by multikey quicksort.  Of equal runs all but
  the earliest are removed whole.  Splitters never part equal seeds, so no
  equal suffixes lie on both sides of a boundary.
* A run that shares its seed with a different run may share single windows with
  it.  Those runs are spelled out from the text, and their windows are compared
  in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tidemark.llm.bytetext import Substrings, pieces, ranges, text_buffer
from tidemark.llm.storage import stored

SEED = 32
#: Runs with one seed that one task compares at most.
CROWD = 100_000
#: Bytes of text whose suffixes one task sorts, on average; it needs about ten times that much memory.
RANGE = 32 << 20
#: Bytes of spelled-out runs that one task compares at once, or those of one seed; it needs some fifty times that much.
COMPARED = 2 << 20
#: Rows that a task hands back at once.
BATCH_ROWS = 100_000
_SUFFIX = "part int, seed long, run long, _id long, start long, windows int, settled boolean"


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text number, first window, number of windows, and the two tokens."""
    n = len(data) - length + 1
    empty = np.zeros(0, np.int64)
    if n <= 0:
        return {"text": empty, "start": empty, "windows": empty, "seed": empty, "run": empty}
    substrings = Substrings(data)
    seeds = substrings.hash_all(SEED)
    # The place in the low bits makes the first of equal seeds win.
    low = np.uint64((1 << max(1, int(len(seeds)).bit_length())) - 1)
    least = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
    reach, wanted = 1, length - SEED + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = offsets[text + 1] - np.arange(n) >= length
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    first, count = first[inside[first]], count[inside[first]]
    return {"text": text[first], "start": first - offsets[text[first]], "windows": count,
            "seed": seeds[(least[first] & low).astype(np.int64)].view(np.int64),
            "run": substrings.hash(first, first + count - 1 + length).view(np.int64)}


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order by the first key, and among equals by the next ones.

    The rows are parted by the first key; only parts with more than one row are
    sorted by the rest.
    """
    order = np.argsort(keys[0], kind="stable")
    if len(keys) == 1 or len(order) < 2:
        return order
    equal = keys[0][order[1:]] == keys[0][order[:-1]]
    open_ = np.flatnonzero(np.append(equal, False) | np.append(False, equal))
    if len(open_):
        rows = order[open_]
        rows = rows[multikey_order([key[rows] for key in keys[1:]])]
        # Back to their part, each in the order of the other keys.
        order[open_] = rows[np.argsort(keys[0][rows], kind="stable")]
    return order


def _splitters(docs: DataFrame, length: int, parts: int) -> np.ndarray:
    """``parts - 1`` seeds that cut a sample of the suffixes into ranges of equal size."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column(0)):
                runs = anchored_runs(*text_buffer(batch.column(0).slice(low, high - low)), length)
                yield pa.RecordBatch.from_arrays([pa.array(runs["seed"])], ["seed"])

    share = min(1.0, 20.0 * parts / max(1, docs.count()))
    sample = docs.select("text").sample(share, seed=1).mapInArrow(seeds, "seed long")
    cuts = sample.agg(F.percentile_approx("seed", [i / parts for i in range(1, parts)] or [0.5], 1000 * parts)).first()[0]
    return np.unique(np.array(cuts or [], np.int64))


def with_unique_order(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_id``: unique numbers that ascend with ``doc_id``.

    That is ``doc_id`` itself if it is unique and never null.  Otherwise the rows are
    numbered in its order, nulls last, and equal ones in the order of their text.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("_id"))
    rows, filled, different = ids.agg(F.count(F.lit(1)), F.count("_id"), F.countDistinct("_id")).first()
    if rows == filled == different:
        return docs.withColumn("_id", F.col("doc_id").cast("long"))
    return stored(docs.orderBy(F.asc_nulls_last("doc_id"), "text").withColumn("_id", F.monotonically_increasing_id()),
                  "numbered")


def whole_keys(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Tables of about ``most`` bytes from rows sorted by ``key``; no two hold the same key."""
    held, size, enough = [], 0, most
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += batch.nbytes
        if size < enough:
            continue
        table = pa.Table.from_batches(held)
        last = int(np.searchsorted(table["key"].to_numpy(), batch["key"][-1].as_py()))
        if last:
            yield table.slice(0, last)
            held = table.slice(last).to_batches()
            size = sum(rest.nbytes for rest in held)
        enough = max(most, 2 * size)
    if held:
        yield pa.Table.from_batches(held)


def range_count(docs: DataFrame) -> int:
    """How many ranges to sort the suffixes in: Spark's shuffle partitions, or more if those would be too large."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE))


def repeated_runs(docs: DataFrame, length: int = 100, parts: int | None = None, crowd: int | None = None) -> DataFrame:
    """Runs of windows that also start earlier: ``_id``, ``start`` and ``windows``, in bytes of the text.

    ``docs`` has ``_id`` (unique, not null) and ``text``.  Runs that have to be
    spelled out are compared in one task per seed.  If more than ``crowd`` (``CROWD``) runs
    share a seed, their windows are dealt out one by one.
    """
    parts = parts or range_count(docs)
    cuts = _splitters(docs, length, parts)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column("text")):
                rows = batch.slice(low, high - low)
                ids = np.asarray(rows.column("_id"))
                runs = anchored_runs(*text_buffer(rows.column("text")), length)
                doc, part = ids[runs["text"]], np.searchsorted(cuts, runs["seed"], "right")
                # Of equal runs at hand, all but the earliest are settled here and spread over the ranges.
                order = multikey_order([runs["run"], doc, runs["start"]])
                later = np.zeros(len(order), bool)
                later[order[1:]] = runs["run"][order[1:]] == runs["run"][order[:-1]]
                part = np.where(later, doc % (len(cuts) + 1), part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), pa.array(runs["seed"]), pa.array(runs["run"]), pa.array(doc),
                     pa.array(runs["start"]), pa.array(runs["windows"], pa.int32()), pa.array(later)],
                    ["part", "seed", "run", "_id", "start", "windows", "settled"])

    def sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        settled = table.filter(table["settled"])
        table = table.filter(pc.invert(table["settled"]))
        if not len(table):
            yield from settled.select(["_id", "start", "windows", "seed", "settled"]).to_batches(BATCH_ROWS)
            return
        seed, run, doc, start = (table[c].to_numpy() for c in ("seed", "run", "_id", "start"))
        order = multikey_order([seed, run, doc, start])
        seed, run = seed[order], run[order]
        new_seed, new_run = np.ones(len(order), bool), np.ones(len(order), bool)
        new_seed[1:] = seed[1:] != seed[:-1]
        new_run[1:] = new_seed[1:] | (run[1:] != run[:-1])
        # Seeds with different runs.
        number = np.cumsum(new_seed) - 1
        mixed = np.bincount(number, new_run)[number] > 1
        keep = ~new_run | mixed
        rows = table.take(pa.array(order[keep]))
        for found, done in ((settled, np.ones(len(settled), bool)), (rows, ~new_run[keep])):
            yield from pa.table({"_id": found["_id"], "start": found["start"], "windows": found["windows"],
                                "seed": found["seed"], "settled": done}).to_batches(BATCH_ROWS)

    runs = stored(docs.select("_id", "text").mapInArrow(suffixes, _SUFFIX)
                  .repartitionById(len(cuts) + 1, "part")
                  .mapInArrow(sort_range, "_id long, start long, windows int, seed long, settled boolean"), "runs")

    unclear = runs.where("not settled")
    crowded = unclear.groupBy("seed").count().where(F.col("count") > (crowd or CROWD)).select("seed", F.lit(True).alias("crowded"))
    spelled = (unclear.join(crowded, "seed", "left").groupBy("_id")
               .agg(F.collect_list(F.struct("start", "windows", "seed", F.coalesce("crowded", F.lit(False))
                                            .alias("crowded"))).alias("runs")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column("text")):
                rows = batch.slice(low, high - low)
                data, offsets = text_buffer(rows.column("text"))
                lists = rows.column("runs")
                fields = {f.name: np.asarray(x) for f, x in zip(lists.type.value_type, lists.flatten().flatten(), strict=True)}
                text = np.repeat(np.arange(len(rows)), np.asarray(lists.value_lengths()))
                start, windows, key = fields["start"], fields["windows"].astype(np.int64), fields["seed"]
                # A crowded run becomes as many runs of one window, each with its own hash for a key.
                copies = np.where(fields["crowded"], windows, 1)
                one = np.repeat(fields["crowded"], copies)
                start = ranges(start, copies)
                text, windows, key = (np.repeat(x, copies) for x in (text, windows, key))
                windows = np.where(one, 1, windows)
                first = start + offsets[text]
                if one.any():
                    key = np.where(one, Substrings(data).hash(first, first + length).view(np.int64), key)
                raw = data.tobytes()
                content = [raw[a:b] for a, b in zip(first.tolist(), (first + windows - 1 + length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(np.asarray(rows.column("_id"))[text]), pa.array(start),
                     pa.array(content, pa.binary())], ["key", "_id", "start", "content"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, COMPARED):
            yield from compare_table(table)

    def compare_table(table: pa.Table) -> Iterator[pa.RecordBatch]:
        data, offsets = text_buffer(table["content"])
        windows = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(table)), windows)
        at = ranges(offsets[:-1], windows)
        start = at - offsets[row] + table["start"].to_numpy()[row]
        doc = table["_id"].to_numpy()[row]
        hashes = Substrings(data).hash(at, at + length)
        order = multikey_order([hashes, doc, start])
        later = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
        later.sort()
        # Neighbouring windows of a run form one again.
        new = np.ones(len(later), bool)
        new[1:] = (np.diff(later) != 1) | (row[later[1:]] != row[later[:-1]])
        first = np.flatnonzero(new)
        yield from pa.table({"_id": doc[later[first]], "start": start[later[first]],
                             "windows": pa.array(np.diff(np.append(first, len(later))), pa.int32())}).to_batches(BATCH_ROWS)

    single = (docs.select("_id", "text").join(spelled, "_id")
              .mapInArrow(spell, "key long, _id long, start long, content binary")
              .repartition(parts, "key").sortWithinPartitions("key").mapInArrow(compare, "_id long, start long, windows int"))
    return runs.where("settled").select("_id", "start", "windows").unionByName(single)


def _cut(text: bytes, start: np.ndarray, end: np.ndarray) -> tuple[bytes, list[dict]]:
    """``text`` without the spans, and the maximal runs that they form."""
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > reach[:-1])
    spans = list(zip(start[new].tolist(), reach[np.append(new[1:], True)].tolist(), strict=True))
    places = [0, *(place for span in spans for place in span), len(text)]
    kept = b"".join([text[a:b] for a, b in zip(places[::2], places[1::2], strict=True)])
    return kept, [{"start": a, "end": b} for a, b in spans]


def remove_repeats(docs: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``kept`` and ``removed``.

    ``kept`` is the UTF-8 text without the removed bytes: binary, or with
    ``as_text`` a string without the characters of which a cut leaves only a part.
    ``removed`` lists the maximal runs removed (start and end in bytes).  Null texts
    count as empty.  Which documents come earlier: see ``with_unique_order``.
    Columns of these names are replaced.
    """
    docs = docs.drop("kept", "removed")
    columns = docs.columns
    docs = with_unique_order(docs)
    spans = (repeated_runs(docs, length).groupBy("_id")
             .agg(F.collect_list(F.struct("start", "windows")).alias("_runs")))
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column("text")):
                rows = batch.slice(low, high - low)
                data, offsets = text_buffer(rows.column("text"))
                raw, kept, removed = data.tobytes(), [], []
                for i, runs in enumerate(rows.column("_runs")):
                    text, spans = raw[offsets[i]:offsets[i + 1]], []
                    if runs.is_valid:
                        start, windows = (np.asarray(field) for field in runs.values.flatten())
                        text, spans = _cut(text, start, start + windows - 1 + length)
                    kept.append(text.decode("utf-8", "ignore") if as_text else text)
                    removed.append(spans)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in columns), pa.array(kept, pa.string() if as_text else pa.binary()),
                     pa.array(removed, span_type)], [*columns, "kept", "removed"])

    schema = StructType([*docs.select(columns).schema.fields,
                         StructField("kept", StringType() if as_text else BinaryType()),
                         StructField("removed", ArrayType(StructType([StructField("start", LongType()),
                                                                      StructField("end", LongType())])))])
    return docs.join(spans, "_id", "left").select(*columns, "_runs").mapInArrow(cut, schema)
