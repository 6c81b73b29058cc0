"""Mixing sources to target weights along a curriculum.

Every source has a target number of words and a weight that varies over the
training run.  The integral of the weight says how much of the target is due by
each moment.  A document lies at some word of its source, and the moment when
that word is due is its position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORDS = r"[^\x20\x09-\x0D]+"
#: Parts that each source is cut into, so that a large source is spread over many tasks.
PARTS = 1024

#: Weight over the course of training, as (moment from 0 to 1, weight) with straight lines between.
EARLY = ((0.0, 1.5), (1.0, 0.5))
EVEN = ((0.0, 1.0), (1.0, 1.0))
LATE = ((0.0, 0.5), (0.6, 1.0), (1.0, 1.75))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """A source name without null that sorts by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def plan_sources(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                 repeats: float = 2.0, schedules: tuple = (EARLY, EVEN, LATE)) -> DataFrame:
    """The target of each source of ``sized`` (``source``, ``size``), one row per source.

    Sources in code-point order, null last, get ``weights`` and ``schedules`` in
    turn.  Together they get ``share`` times all words.  No target exceeds
    ``repeats`` times its source's words; what lies above is shared out among
    the others by weight until none is above.  Returns ``_source``,
    ``source_size``, ``target`` and ``schedule``.
    """
    per_source = sized.groupBy(_key(F.col("source")).alias("_source")).agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy("_source")) - 1
    every = Window.partitionBy()
    turn = [F.array(*map(F.lit, weights)), F.array(*[F.array(*[
        F.struct(F.lit(at).alias("at"), F.lit(w).alias("w")) for at, w in line]) for line in schedules])]
    ranked = (per_source.withColumn("_n", number)
              .withColumn("_w", turn[0][F.col("_n") % len(weights)])
              .withColumn("schedule", turn[1][F.col("_n") % len(schedules)])
              .withColumn("_cap", repeats * F.col("source_size")))
    # Filled up by rising cap per weight: the level reached when all sources before a row are full.
    before = Window.orderBy(F.col("_cap") / F.col("_w"), "_source").rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / (F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    levels = ranked.withColumn("_level", level)
    open_level = F.max(F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))).over(every)
    return levels.select("_source", "source_size", "schedule", F.coalesce(
        F.least(F.col("_cap"), open_level * F.col("_w")), F.col("_cap")).alias("target"))


def moment_due(amount: Column, schedule: Column) -> Column:
    """The moment by which the share ``amount`` (0 to 1) of a source is due.

    Inverts the integral of ``schedule``, an array of (``at``, ``w``) points with
    straight lines between them.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.size(schedule) - 1), lambda i: F.struct(
        schedule[i - 1]["at"].alias("at"), schedule[i - 1]["w"].alias("w"),
        (schedule[i]["at"] - schedule[i - 1]["at"]).alias("span"),
        (schedule[i]["w"] - schedule[i - 1]["w"]).alias("rise")))
    def area(p):
        return p["span"] * (p["w"] + p["rise"] / 2)
    whole = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + area(p))

    def moment(p, rest):
        # rest = w x + rise x^2 / (2 span), solved for x without loss of digits.
        root = F.sqrt(F.greatest(p["w"] * p["w"] + 2 * rest * p["rise"] / p["span"], F.lit(0.0)))
        return p["at"] + F.least(p["span"], F.coalesce(2 * rest / F.nullif(p["w"] + root, F.lit(0.0)), F.lit(0.0)))

    start = F.struct((amount * whole).alias("rest"), F.lit(None).cast("double").alias("found"))
    return F.aggregate(pairs, start, lambda state, p: F.struct(
        (state["rest"] - area(p)).alias("rest"),
        F.when(state["rest"] >= 0, moment(p, state["rest"])).otherwise(state["found"]).alias("found")))["found"]


def assign_positions(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source``, ``size``) with their places in the mix.

    Adds ``source_size``, ``target``, ``taken`` (words that the mix takes, repeats
    counted) and ``passes``: for each time that the document is taken its
    ``position`` from 0 to 1 and the ``words`` taken.  Within a source documents
    follow a hash of their id.  A source is gone through again until its target is
    met, so only the last document of the last pass is taken in part.  Documents
    without words are taken with the words at their place.  Equal rows share out
    their places in any order.  Columns of these names are replaced.
    """
    docs = docs.drop("source_size", "target", "taken", "passes")
    keyed = (docs.withColumn("_source", _key(F.col("source")))
             .withColumn("_hash", F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))))
    keyed = keyed.withColumn("_part", F.pmod("_hash", F.lit(PARTS)))
    parts = keyed.groupBy("_source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("_earlier", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
             .join(plan, "_source"))
    within = (Window.partitionBy("_source", "_part").orderBy("_hash", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (keyed.withColumn("_own", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, ["_source", "_part"])
              .withColumn("_first", F.col("_earlier") + F.col("_own")))
    goal = F.round("target").cast("long")
    rounds = F.greatest(F.ceil(goal / F.greatest("source_size", F.lit(1))), F.lit(1))
    passes = F.transform(F.sequence(F.lit(0).cast("long"), rounds.cast("long") - 1), lambda i: F.struct(
        moment_due((F.col("_first") + i * F.col("source_size")) / F.greatest(goal, F.lit(1)),
                   F.col("schedule")).alias("position"),
        F.least(F.col("size"), goal - F.col("_first") - i * F.col("source_size")).alias("words")))
    passes = F.filter(passes, lambda p: (p["words"] > 0) | ((F.col("size") == 0) & (p["words"] == 0)))
    return (placed.withColumn("passes", passes)
            .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"]))
            .drop("_source", "_hash", "_part", "_own", "_earlier", "_first", "schedule"))


def training_order(placed: DataFrame) -> DataFrame:
    """One row for each time a document is taken, range-sorted by position.

    A document taken in part counts if at least half its words are taken.
    """
    taken = placed.select("*", F.inline("passes")).where(2 * F.col("words") >= F.col("size"))
    return taken.orderBy("position", "doc_id").drop("passes", "words")
