"""Similarity join of documents on word n-grams, and the groups that its links form.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  The join has three steps:

1. Documents with equal sets become one node.
2. Each node's set is cut into so many segments of the hash space that two
   linked sets must agree in one of them.  Nodes that share several segments,
   directly or through others, form a candidate group, and so do all nodes with a
   segment that reaches beyond such a group.  Most nodes are in none.
3. Within a group the sets, in one global order, form a prefix tree.  Its edges
   are walked once for all sets at a time, so sets that begin alike share the
   count of common n-grams.  A subtree is left as soon as the n-grams that
   remain cannot lift the overlap to the threshold.

No step drops or caps candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.bytetext import LOWER, Substrings, mix, pieces, text_buffer, word_bounds
from tidemark.llm.components import components
from tidemark.llm.storage import stored, unused
from tidemark.workspace import new_folder


def ngram_sets(column: pa.Array, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text end to end, and the number of each text.

    A-Z count as a-z.  A text with fewer words has its whole sequence as one
    n-gram; one without words has an empty set.
    """
    data, offsets = text_buffer(column)
    data = LOWER[data]
    starts, ends, texts = word_bounds(data, offsets)
    words = Substrings(data).hash(starts, ends)
    n_words = np.bincount(texts, minlength=len(column))
    firsts = np.cumsum(n_words) - n_words
    grams, owners = [], []
    for length in range(1, size + 1):
        # Windows of full length, or the whole of a shorter text.
        if length < size:
            at = firsts[n_words == length]
        else:
            at = np.flatnonzero(texts[:len(texts) - size + 1] == texts[size - 1:]) if len(texts) >= size else texts[:0]
        hashes = np.full(len(at), length, np.uint64)
        for i in range(length):
            hashes = mix(hashes + words[at + i])
        grams.append(hashes)
        owners.append(texts[at])
    hashes, owner = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(column) < 65536 else np.int64), kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(column))


#: N-grams that one task compares at a time; it needs some 75 bytes for each.
BLOCK = 1_000_000
#: Marks that a set shares with the first of a group of copies.
FIRM = 3
#: Expected number of equal segments of two sets that differ as much as linked ones can.  Differences
#: fall on segments at random, so the chance that none is equal is under exp(-UNHIT), one in a million.
UNHIT = 14


class Threshold:
    """Integer bounds that a Jaccard similarity of ``percent`` / 100 sets on set sizes and overlaps."""

    def __init__(self, percent: int):
        self.percent = percent
        # Segment counts; the sizes of linked sets lie at most two steps apart.
        self.ladder = np.unique(np.ceil((100 / percent) ** np.arange(0, 700 * (100 - percent) // 100 + 40)))
        self.ladder = self.ladder[self.ladder < 2 ** 31].astype(np.int64)
        # Most differences at which so many segments surely, or all but surely, hold an equal one.
        x = np.log(np.maximum(self.ladder / UNHIT, 1)) * self.ladder
        self.bearable = np.maximum(self.ladder - 1, x.astype(np.int64))

    def largest(self, size: np.ndarray) -> np.ndarray:
        """Size of the largest set that can link to one of ``size``."""
        return 100 * size // self.percent

    def smallest(self, size: np.ndarray) -> np.ndarray:
        return -(-self.percent * size // 100)

    def overlap(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Least number of common n-grams of two linked sets."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def difference(self, size: np.ndarray) -> np.ndarray:
        """Most n-grams in only one of two linked sets, of which the smaller has ``size``."""
        return (size + self.largest(size)) * (100 - self.percent) // (100 + self.percent)

    def step(self, size: np.ndarray) -> np.ndarray:
        """Place in ``ladder`` of the segment count for a smaller set of ``size``."""
        return np.searchsorted(self.bearable, self.difference(size))


def signatures(grams: np.ndarray, sizes: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segments of each set, and the set of each; linked sets share at least one.

    Two linked sets use the segment count of the smaller one, so a set takes part
    with every count that a linked smaller set can have.  There are more segments
    than n-grams in which the two differ, so some are the same in both.  If those
    may all be empty, a set also emits its lowest n-grams, of which linked sets
    share one.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    spread = mix(grams)
    part = (grams >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
    step, last = threshold.step(threshold.smallest(sizes)), threshold.step(sizes)
    found, owners, gaps = [], [], np.zeros(len(sizes), bool)
    while (active := (step <= last) & (sizes > 0)).any():
        counts = threshold.ladder[np.minimum(step, len(threshold.ladder) - 1)]
        keep = active[owner]
        mine = owner[keep]
        segment = (part[keep] * counts[mine]).astype(np.int64)
        new = np.ones(len(mine), bool)
        new[1:] = (mine[1:] != mine[:-1]) | (segment[1:] != segment[:-1])
        starts = np.flatnonzero(new)
        content = np.add.reduceat(spread[keep], starts)
        found.append(mix(content + mix((counts[mine[starts]] << 32 | segment[starts]).astype(np.uint64))))
        owners.append(mine[starts])
        filled = np.bincount(mine[starts], minlength=len(sizes))
        gaps |= active & (filled <= np.minimum(threshold.difference(sizes), counts - 1))
        step = step + 1
    rank = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lead = gaps[owner] & (rank <= (sizes - threshold.smallest(sizes))[owner])
    return np.concatenate([*found, grams[lead]]), np.concatenate([*owners, owner[lead]])


def _node(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    ends = np.cumsum(sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def link_sets(grams: list[np.ndarray], threshold: Threshold, cells: int = 1 << 25) -> np.ndarray:
    """For each set the first one of its group: the sets that it reaches by links.

    The sets, spelled in order of falling frequency, are sorted, so equal
    beginnings lie together; a run of sets with a common beginning is a subtree of
    their prefix tree.  N-grams of one set alone can't overlap and are only counted.
    A set isn't compared with sets that it already reaches.
    """
    sizes = np.array([len(g) for g in grams], np.int64)
    group = np.arange(len(grams))
    _, ranks, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    place = np.empty(len(counts), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    shared = int((counts > 1).sum())
    spelled = [np.sort(r)[:np.count_nonzero(r < shared)] for r in np.split(place[ranks], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(grams)), key=lambda i: spelled[i].astype(">u4").tobytes())
    common = np.zeros(len(grams), np.int64)
    for i in range(1, len(order)):
        x, y = spelled[order[i - 1]], spelled[order[i]]
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        common[i] = differ[0] if len(differ) else n
    rest = np.array([len(spelled[i]) for i in order])
    tree_sizes = sizes[order]

    lot = max(1, cells // max(shared, 1))
    for low in range(0, len(grams), lot):
        asked = np.arange(low, min(low + lot, len(grams)))
        member = np.zeros((shared, len(asked)), np.uint8)
        for column, i in enumerate(asked):
            member[spelled[i], column] = 1
        left = np.array([len(spelled[i]) for i in asked])
        # Runs of the sorted sets still to visit: bounds, depth, who asks, their common n-grams so far.
        stack = [(0, len(order), 0, np.arange(len(asked)), np.zeros(len(asked), np.int64))]
        while stack:
            first, end, depth, who, overlap = stack.pop()
            if end - first == 1:
                fresh = group[asked[who]] != group[order[first]]
                who, overlap = who[fresh], overlap[fresh]
            deep = rest[first] if end - first == 1 else int(common[first + 1:end].min())
            if deep > depth and len(who):
                overlap = overlap + member[np.ix_(spelled[order[first]][depth:deep], who)].sum(axis=0, dtype=np.int64)
            longest = rest[first:end].max() - deep
            possible = overlap + np.minimum(longest, left[who] - overlap)
            fits = possible >= threshold.overlap(sizes[asked[who]], tree_sizes[first:end].min())
            who, overlap = who[fits], overlap[fits]
            if not len(who):
                continue
            if end - first == 1:
                joined = np.unique(np.append(group[asked[who]], group[order[first]]))
                group[np.isin(group, joined)] = joined[0]
                continue
            cuts = np.flatnonzero(common[first + 1:end] == deep) + first + 1
            stack += [(a, b, deep, who, overlap) for a, b in
                      zip([first, *cuts], [*cuts, end], strict=True)]
    return group


def deal_pairs(sets: DataFrame, block: int) -> DataFrame:
    """Deal ``sets`` to tasks so that each set that is ``astray`` meets all others of its candidate group.

    ``sets`` has ``candidate``, ``node``, ``grams`` and ``astray``.  Both kinds are cut
    into parts of about half a ``block`` of n-grams.  The rows of the result with the
    same ``candidate``, ``left`` and ``right`` are two such parts: one of each kind,
    or two of sets astray, whose ``left`` is negative.
    """
    grams = F.octet_length("grams") / 8

    def parts(kind: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(2 * F.sum(F.when(kind, grams).otherwise(0)) / block)).cast("long")

    counts = sets.groupBy("candidate").agg(parts(F.col("astray")).alias("strays"), parts(~F.col("astray")).alias("homes"))
    part = F.pmod(F.xxhash64("node"), F.when(F.col("astray"), F.col("strays")).otherwise(F.col("homes")))
    dealt = sets.join(counts, "candidate").withColumn("part", part)

    def all_of(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)

    def pair(left: Column, right: Column) -> Column:
        return F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    mine = F.col("part")
    with_strays = F.transform(all_of("strays"), lambda other: pair(mine, other))
    with_homes = F.transform(all_of("homes"), lambda other: pair(other, mine))
    among_strays = F.transform(F.filter(all_of("strays"), lambda other: other != mine),
                               lambda other: pair(-1 - F.least(mine, other), F.greatest(mine, other)))
    pairs = F.when(F.col("astray"), F.concat(with_homes, among_strays)).otherwise(with_strays)
    return dealt.withColumn("pair", F.explode(pairs)).select(*sets.columns, "pair.left", "pair.right")


def similar_groups(docs: DataFrame, percent: int = 80, size: int = 5, block: int = BLOCK) -> DataFrame:
    """The group of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles`` (its distinct word n-grams) and
    ``component_id``: the smallest ``doc_id`` that it reaches over links, its own
    included.  Documents link when ``percent`` of the n-grams of both are common.
    A document without words has no links, not even to others like it.  Rows with
    the same ``doc_id`` are kept apart; a null ``doc_id`` takes part like others
    and is a group's id only if there is no other.
    """
    rows = linked_rows(docs, percent, size, block)
    return rows.select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, percent: int = 80, size: int = 5, block: int = BLOCK) -> DataFrame:
    """The rows of ``docs`` without those linked to an earlier one.

    Of each group (see ``similar_groups``) the row with the smallest ``doc_id`` stays,
    null being the largest, and of several with that id the one whose text has the
    smallest hash.  Rows that agree in id and text count as copies, and one of them
    stays.  Documents without words are in no group and all stay.
    """
    name = unused(docs, "text_hash")
    rows = stored(linked_rows(docs, percent, size, block).where("first is not null").select(
        "doc_id", "text_hash", ((F.struct("doc_id", "text_hash")).eqNullSafe(
            F.struct("first.doc_id", "first.text_hash"))).alias("leads")), "grouped")
    keyed = docs.withColumn(name, F.xxhash64("text"))

    def among(found: DataFrame, kind: str) -> DataFrame:
        same = keyed["doc_id"].eqNullSafe(found["doc_id"]) & (keyed[name] == found["text_hash"])
        return keyed.join(found, same, kind)

    once = among(rows.where("not leads").select("doc_id", "text_hash").distinct(), "left_anti")
    repeated = rows.where("leads").groupBy("doc_id", "text_hash").count().where("count > 1").drop("count")
    if not repeated.isEmpty():
        keyed = once
        once = among(repeated, "left_anti").unionByName(among(repeated, "left_semi").dropDuplicates(["doc_id", name]))
    return once.drop(name)


def linked_rows(docs: DataFrame, percent: int, size: int, block: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and the ``first`` row of the group for each row of ``docs``.

    ``first`` is a struct of ``missing`` (no id), ``doc_id`` and ``text_hash``, null
    for documents without words.

    Groups of candidates with more than ``block`` n-grams are dealt out to several
    tasks.  Each task also gets the group's first set; sets that don't reach it
    then meet all others in pairs of parts, so every pair is either compared or
    known to be in one group, and no task holds more than two parts.
    """
    spark = docs.sparkSession
    threshold = Threshold(percent)
    folder = new_folder(spark, "similar")
    # Rows with the same ``doc_id``, or none, are told apart by their text.
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column("text")):
                rows = batch.slice(low, high - low)
                grams, sizes = ngram_sets(rows.column("text"), size)
                nodes = _node(grams, sizes)
                # Of equal sets in the batch only the first gives signatures.
                once = np.zeros(len(sizes), bool)
                once[np.unique(nodes, return_index=True)[1]] = True
                marks, owners = signatures(grams[np.repeat(once, sizes)], sizes[once], threshold)
                counts = np.zeros(len(sizes), np.int64)
                counts[once] = np.bincount(owners, minlength=int(once.sum()))
                marks = marks[np.argsort(owners, kind="stable")].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_hash"), pa.array(sizes), pa.array(nodes, mask=sizes == 0),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(marks))],
                    ["doc_id", "text_hash", "n_shingles", "node", "marks"])

    schema = "doc_id long, text_hash long, n_shingles long, node long, marks array<long>"
    docs.mapInArrow(describe, schema).write.parquet(f"{folder}/sets")
    described = spark.read.schema(schema).parquet(f"{folder}/sets")

    # Of all marks only those of several nodes are kept, with the smallest of these.
    marks = described.select("node", F.explode("marks").alias("mark"))
    shared = stored(marks.withColumn("first", F.min("node").over(Window.partitionBy("mark"))).where("node <> first")
                    .distinct(), "shared")

    # Copies with small changes share many marks with the first of them, and form one group.
    often = shared.groupBy(F.col("node").alias("a"), F.col("first").alias("b")).count().where(F.col("count") >= FIRM)
    close = components(often).select("node", F.col("component").alias("candidate"))
    # What shares a mark beyond such groups is compared mark by mark.
    holders = shared.select("mark", "node").unionByName(shared.select("mark", F.col("first").alias("node")).distinct())
    loose = (holders.join(close, "node", "left").groupBy("mark")
             .agg(F.min(F.coalesce("candidate", "node")).alias("low"), F.max(F.coalesce("candidate", "node")).alias("high"))
             .where("low <> high").select("mark"))
    single = holders.join(loose, "mark").select("node", F.col("mark").alias("candidate"))

    # One document stands for all with the same set.
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")).alias("least"),
        F.first("n_shingles").alias("n"))
    groups = close.unionByName(single)
    weights = groups.join(nodes, "node").groupBy("candidate").agg(
        F.ceil(F.sum("n") / block).alias("blocks"), F.min("node").alias("leader"))
    members = stored(groups.join(weights, "candidate"), "groups")
    wanted = members.select("node").distinct().join(nodes, "node").select(
        "node", F.col("least.doc_id").alias("least"), F.col("least.text_hash").alias("least_hash"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column("text")):
                rows = batch.slice(low, high - low)
                grams, sizes = ngram_sets(rows.column("text"), size)
                ends = np.cumsum(sizes)
                own = _node(grams, sizes) == np.asarray(rows.column("node"))
                sets = pa.array([grams[e - n:e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), sets], ["node", "grams"]).filter(pa.array(own))

    same = F.col("doc_id").eqNullSafe(F.col("least")) & (F.col("text_hash") == F.col("least_hash"))
    sets = stored(docs.join(wanted, same).select("node", "text")
                  .mapInArrow(spell, "node long, grams binary"), "spelled")
    spelled = members.join(sets, "node")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending")])
        nodes = table.column("node").to_numpy()
        group = link_sets([np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()], threshold)
        # The first row is the candidate group's first set.
        return pa.table({"a": nodes, "b": nodes[group], "candidate": table.column("candidate"),
                         "blocks": table.column("blocks"), "astray": group != group[0]})

    linked = "a long, b long, candidate long, blocks long, astray boolean"
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = spelled.withColumn("block", F.explode(
        F.when(F.col("node") == F.col("leader"), every_block).otherwise(F.array(own_block))))
    dealt.groupBy("candidate", "block").applyInArrow(link, linked).write.parquet(f"{folder}/links")
    links = spark.read.schema(linked).parquet(f"{folder}/links")
    astray = links.where("blocks > 1 and astray").select(F.col("a").alias("node"), "candidate").distinct()
    if not astray.isEmpty():
        split = (spelled.join(astray.select("candidate").distinct(), "candidate", "left_semi")
                 .join(astray.withColumn("astray", F.lit(True)), ["node", "candidate"], "left")
                 .withColumn("astray", F.coalesce("astray", F.lit(False))))
        links = links.unionByName(deal_pairs(split, block).groupBy("candidate", "left", "right").applyInArrow(link, linked))

    groups = components(links.select("a", "b"))
    grouped = groups.join(nodes, "node")
    least = grouped.groupBy("component").agg(F.min("least").alias("least"))
    named = grouped.select("node", "component").join(least, "component").select("node", "least")
    alone = nodes.join(groups, "node", "left_anti").select("node", "least")
    return (described.select("doc_id", "text_hash", "n_shingles", "node").join(named.unionByName(alone), "node", "left")
            .select("doc_id", "text_hash", "n_shingles", F.col("least").alias("first")))
