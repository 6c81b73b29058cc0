"""Language-model scoring with a hashed maximum-entropy model.

The probability of a word is that of its class given the words before it, times
that of the word within its class.  Both depend on hashed features of the
history: class n-grams, the last word, and pairs with a gap (skips).  The class
is a softmax over all classes.  The word is found by halving its class time and
again by the bits of the words' hashes; each half is a softmax of the two, which
starts from their training counts.  Words that agree in all ``BITS`` bits share
what is left by their counts.

Weights are trained by gradient updates, which together take in every training
text.  In each round the tasks sum gradients over their documents, Spark adds
these up by shards of the weight table, and the driver applies the step.  The
weight table has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.bytetext import LOWER, Substrings, mix, pieces, text_buffer, word_bounds
from tidemark.llm.storage import stored

CLASSES = 64
ROWS = 1 << 13
SHARDS = 16
#: How often a class is halved, and the number of weights for all halves.
BITS = 12
HALVES = 1 << 19
#: Features of the history that the halves depend on: the last two classes, the last word, and a skip.
PICKED = (1, 2, 4)
#: Smoothing of all counts.
ADDED = 0.1
#: Stands for the end of a text; it has class 0 to itself.
END = np.uint64(1)
#: Documents that are scored together.
BLOCK = 2048


class Tokens(NamedTuple):
    """Words of several texts, each text followed by an end."""

    word: np.ndarray
    kind: np.ndarray
    text: np.ndarray
    place: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    """Hash, class, text number and place in its text of every token; A-Z count as a-z."""
    data, offsets = text_buffer(column)
    data = LOWER[data]
    starts, ends, texts = word_bounds(data, offsets)
    words = Substrings(data).hash(starts, ends)
    # The class is a hash of the last two bytes: endings tell much about language and grammar.
    tail = data[ends - 1].astype(np.uint64) << np.uint64(8) | data[np.maximum(ends - 2, starts)]
    kinds = 1 + (mix(tail) % np.uint64(CLASSES - 1)).astype(np.int64)
    counts = np.bincount(texts, minlength=len(column))
    stops = np.cumsum(counts)
    text = np.insert(texts, stops, np.arange(len(column)))
    first = stops - counts + np.arange(len(column))
    return Tokens(np.insert(words, stops, END), np.insert(kinds, stops, 0), text, np.arange(len(text)) - first[text])


class Model(NamedTuple):
    """What scores a word: ``bias`` of each class, the share of the ``upper`` half at each node, and ``weights``.

    The first ``CLASSES * ROWS`` weights are those of the classes, the others those of the halves.
    """

    bias: np.ndarray
    upper: np.ndarray
    weights: np.ndarray


def features(found: Tokens) -> np.ndarray:
    """Hashes of the history of each token, one row per kind of feature."""
    def before(values: np.ndarray, lag: int) -> np.ndarray:
        moved = np.zeros(len(values), np.uint64)
        moved[lag:] = values[:-lag].astype(np.uint64)
        moved[found.place < lag] = 0
        return moved

    one, two, three = (before(found.kind, lag) for lag in (1, 2, 3))
    last = before(found.word, 1)
    many = np.uint64(CLASSES)
    keys = [one, one * many + two, last, two * many + three, one * many + three]
    return np.stack([mix(key + np.uint64((i + 1) << 50)) for i, key in enumerate(keys)])


def class_rows(active: np.ndarray) -> np.ndarray:
    """Rows of the classes' weights for hashed features."""
    return (active % np.uint64(ROWS)).astype(np.int64)


def class_chances(rows: np.ndarray, model: Model) -> np.ndarray:
    """Softmax over the classes for each token, one row per token."""
    weights = model.weights[:CLASSES * ROWS].reshape(ROWS, CLASSES)
    # Every update moves a weight by less than its step, so no score comes near an overflow.
    scores = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        scores += weights.take(row, axis=0)
    scores += model.bias
    np.exp(scores, out=scores)
    scores /= (scores @ np.ones(CLASSES, np.float32))[:, None]
    return scores


def leaves(kind: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Where the halving of its class leads for each word."""
    return kind << BITS | (word >> np.uint64(64 - BITS)).astype(np.int64)


def upper_shares(mass: np.ndarray) -> np.ndarray:
    """Share of the upper half at every node, from the ``mass`` of each leaf; nodes of depth d start at CLASSES << d."""
    shares = np.zeros(CLASSES << BITS)
    for depth in reversed(range(BITS)):
        halves = mass.reshape(-1, 2)
        mass = halves.sum(axis=1)
        shares[CLASSES << depth:CLASSES << depth + 1] = halves[:, 1] / np.where(mass > 0, mass, 1)
    return shares


def halvings(leaf: np.ndarray, active: np.ndarray, model: Model) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each halving the weights in use, whether the word lies in the upper half, and the chance of that half."""
    weights = model.weights[CLASSES * ROWS:]
    for depth in range(BITS):
        node = (leaf >> BITS - depth) + (CLASSES << depth)
        salt = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        at = (((active ^ salt) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(65 - HALVES.bit_length())).astype(np.int64)
        share = model.upper[node]
        odds = share * np.exp(weights.take(at).sum(axis=0))
        yield at, (leaf >> BITS - 1 - depth & 1).astype(bool), odds / (odds + (1 - share))


def _lots(found: Tokens, size: int = 1 << 13) -> Iterator[tuple[slice, np.ndarray]]:
    active = features(found)
    for low in range(0, active.shape[1], size):
        yield slice(low, low + size), active[:, low:low + size]


def gradient(column: pa.Array, model: Model) -> np.ndarray:
    """Two sums for each weight over the texts of a column.

    For classes these are the observed and the expected count with each feature,
    for halves the observed less the expected count, and its variance.
    """
    seen, expected = np.zeros(ROWS * CLASSES), np.zeros((CLASSES // 2, ROWS), np.complex64)
    excess, spread = np.zeros(HALVES), np.zeros(HALVES)
    found = tokens(column)
    leaf = leaves(found.kind, found.word)
    for part, active in _lots(found):
        rows = class_rows(active)
        # Two classes at a time, as the parts of a complex number: sums by index cost the same for both.
        chances = np.ascontiguousarray(class_chances(rows, model).view(np.complex64).T)
        for row in rows:
            np.add.at(seen, row * CLASSES + found.kind[part], 1.0)
            for total, pair in zip(expected, chances, strict=True):
                np.add.at(total, row, pair)
        for at, upper, chance in halvings(leaf[part], active[list(PICKED)], model):
            for row in at:
                np.add.at(excess, row, upper - chance)
                np.add.at(spread, row, chance * (1 - chance))
    return np.stack([np.append(seen, excess), np.append(np.ascontiguousarray(expected.T).view(np.float32), spread)]).astype(np.float32)


def train(docs: DataFrame, model: Model, rounds: int = 5, step: float = 0.35) -> Model:
    """``model`` after ``rounds`` gradient updates over ``docs`` (``doc_id``, ``text``).

    Each round takes another part of the documents, and the rounds together take all.
    """
    size = CLASSES * ROWS + HALVES

    def sums(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size), np.float32)
        for batch in batches:
            for low, high in pieces(batch.column(0)):
                total += gradient(batch.column(0).slice(low, high - low), model)
        parts = [part.tobytes() for part in np.split(total, SHARDS, axis=1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SHARDS), pa.int32()), pa.array(parts, pa.binary())],
                                         ["shard", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(2 * size // SHARDS, np.float32)
        for part in table["sums"]:
            total += np.frombuffer(part.as_buffer(), np.float32)
        return pa.table({"shard": table["shard"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds))
    # Each task sends a whole table of sums, so there are no more tasks than keep the cluster busy.
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    for number in range(rounds):
        shards = (docs.where(turn == number).select("text").coalesce(tasks)
                  .mapInArrow(partial(sums, model=model), "shard int, sums binary")
                  .groupBy("shard").applyInArrow(add, "shard int, sums binary").orderBy("shard").collect())
        if shards:
            first, second = np.concatenate([np.frombuffer(r["sums"], np.float32).reshape(2, -1) for r in shards], axis=1)
            kinds = np.arange(size) < CLASSES * ROWS
            change = np.where(kinds, first - second, first)
            most = np.maximum(np.where(kinds, first, np.abs(first)), second)
            model = model._replace(weights=(model.weights + step * change / (most + 2)).astype(np.float32))
    return model


def count_words(docs: DataFrame) -> DataFrame:
    """Training counts of the words of each block of documents.

    Returns ``block``, ``word`` (a hash), ``kind`` (its class), ``seen`` (its count
    in all training texts) and ``first`` (true once for each word).  Words are
    counted within each task before they are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in np.unique(np.asarray(batch.column("block"))):
                rows = batch.filter(pa.array(np.asarray(batch.column("block")) == block))
                found = tokens(rows.column("text"))
                words, at, which = np.unique(found.word, return_index=True, return_inverse=True)
                learned = ~np.asarray(rows.column("held_out"))[found.text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(words), block)), pa.array(words.view(np.int64)),
                     pa.array(found.kind[at].astype(np.int32)), pa.array(np.bincount(which, learned).astype(np.int64))],
                    ["block", "word", "kind", "n"])

    counted = docs.select("block", "held_out", "text").mapInArrow(count, "block long, word long, kind int, n long")
    word = Window.partitionBy("word")
    return counted.select("block", "word", "kind", F.sum("n").over(word).alias("seen"),
                          (F.row_number().over(word.orderBy("block")) == 1).alias("first"))


SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``, ``held_out``), learning from those not held out.

    Returns the columns of ``SCORES``: tokens with the end of the text, how many
    of them occur in training texts, the number of training tokens, and the log10
    probability of the text under the counts alone and under the model.  Null texts
    count as empty: they have the end alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
                       F.coalesce(F.floor(F.col("doc_id") / BLOCK), F.lit(-1)).cast("long").alias("block"))
    words = stored(count_words(docs), "words")
    leaf = F.shiftleft("kind", BITS) + F.shiftrightunsigned("word", 64 - BITS)
    rows = (words.where("first and seen > 0").groupBy(leaf.cast("long").alias("leaf"))
            .agg(F.sum("seen").alias("n"), F.count(F.lit(1)).alias("v")).toArrow())
    counted = np.zeros((2, CLASSES << BITS))
    counted[:, rows["leaf"].to_numpy()] = rows["n"].to_numpy(), rows["v"].to_numpy()
    in_class, different = counted.reshape(2, CLASSES, -1).sum(axis=2)
    n_all, v_all = int(in_class.sum()), int(different.sum())
    bias = np.log((in_class + ADDED) / (n_all + ADDED * CLASSES)).astype(np.float32)
    mass = counted[0] + ADDED * counted[1]
    model = train(docs.where(~F.col("held_out")), Model(
        bias, upper_shares(mass), np.zeros(CLASSES * ROWS + HALVES, np.float32)))
    # All words that no training text has count as one more word of their class.
    unseen = ADDED / (in_class + ADDED * (different + 1))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        known = counts["word"].to_numpy()
        order = np.argsort(known)
        known, seen = known[order], counts["seen"].to_numpy()[order]
        results = []
        column = texts["text"].combine_chunks()
        for low, high in pieces(column):
            found = tokens(column.slice(low, high - low))
            count = seen[np.searchsorted(known, found.word.view(np.int64))] + ADDED
            hit, leaf = count > 0.5, leaves(found.kind, found.word)
            within = np.where(hit, (1 - unseen[found.kind]) * count / np.where(hit, mass[leaf], 1), unseen[found.kind])
            chance = np.log10(within)
            for part, active in _lots(found):
                chances = class_chances(class_rows(active), model)
                chance[part] += np.log10(chances[np.arange(len(chances)), found.kind[part]])
                path = np.ones(len(chances))
                for _, upper, share in halvings(leaf[part], active[list(PICKED)], model):
                    path *= np.where(upper, share, 1 - share)
                chance[part] += np.log10(np.where(hit[part], path, 1))
            base = np.log10(count / (n_all + ADDED * (v_all + 1)))
            results.append([np.bincount(found.text, x, high - low) for x in (None, hit, base, chance)])
        total, hits, base, chance = (np.concatenate(x) for x in zip(*results, strict=True))
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": total.astype(np.int64),
            "n_known": hits.astype(np.int64), "train_tokens": np.full(len(total), n_all),
            "base_score": base, "score": chance})

    return (docs.groupBy("block").cogroup(words.select("block", "word", "seen").groupBy("block"))
            .applyInArrow(score, SCORES))
