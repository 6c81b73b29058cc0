"""How the filters of a corpus interact: what each removes, alone and after the others.

Every document gets one bit for each filter that it fails.  Whatever the order of
the filters, it is removed by the first one that it fails, so the numbers of
documents by combination of bits say all there is to know about every order.

Most filters look at one text.  Whether an equal text with a smaller id exists
takes a join of the corpus with itself; its ids are added to those of the other
failures before the combinations are counted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: A text with more than this share of all documents is common; fewer than 1 / COMMON texts can be.
COMMON = 0.001
#: Parts that the copies of a common text are dealt to.
PARTS = 64


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text is short, repeats its words, shouts, or holds special characters."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``hash`` of the text) with a copy of smaller ``doc_id``.

    Copies are combined within each task before they are shuffled, so only the
    smallest id of each repeated text meets the documents again.  The copies of a
    common text are dealt to several tasks.  A null ``doc_id`` is neither smaller
    nor larger than another.
    """
    firsts = stored(docs.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1"), "copies")
    common = firsts.where(F.col("n") > COMMON * docs.count())
    # The hashes of common texts: at most 1 / COMMON rows.
    hashes = F.broadcast(common.select("hash", F.lit(PARTS).alias("parts")).distinct())
    parts = F.coalesce("parts", F.lit(1))
    dealt = docs.join(hashes, "hash", "left").withColumn("deal", F.pmod(F.xxhash64("doc_id"), parts)).drop("parts")
    each = firsts.join(hashes, "hash", "left").select("hash", "text", "first", F.explode(F.sequence(
        F.lit(0).cast("long"), parts - 1)).alias("deal"))
    same = [dealt[c] == each[c] for c in ("hash", "deal", "text")]
    return dealt.join(each, [*same, each["first"] < dealt["doc_id"]], "left_semi").drop("deal")


def failed_filters(docs: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """The filters that each row of ``docs`` (``doc_id``, ``text``, ``part``) fails, as ``bits``.

    The first of ``failures`` is the lowest bit; the highest one marks copies of a
    text with a smaller id.  A null text is empty.  Returns ``doc_id``, ``part``,
    ``bits`` and ``n``, the number of rows that agree in id, text and part.
    """
    keyed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "part")
             .withColumn("hash", F.xxhash64("text")))
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    ids = ["doc_id", "hash", "part"]
    marks = keyed.select(*ids, bits.alias("bits"), F.lit(1).alias("n")).unionByName(
        later_copies(keyed).select(*ids, F.lit(1 << len(failures)).alias("bits"), F.lit(0).alias("n")))
    return marks.groupBy(*ids).agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n")).drop("hash")


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of every order of ``filters`` (one letter each).

    ``counts`` has ``part``, ``bits``, ``good``, ``toxic`` and ``n``.  Returns for each
    part, ``filter_order`` and ``step`` the documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing, but removed before), ``unique_fails``
    (failing only this filter), ``good_lost`` and ``toxic_lost`` (removed here), and
    ``shapley``: what the filter removes over all orders together.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": 1 << filters.index(order[i]),
              "before": sum(1 << filters.index(f) for f in order[:i])}
             for order in permutations(filters) for i in range(len(filters))]
    each = counts.select("*", F.inline(F.from_json(
        F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")))
    fails = F.col("bits").bitwiseAND(F.col("own")) != 0
    gone = F.col("bits").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, share: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("n") * share).otherwise(0)).cast("long")

    # A document that fails k filters is removed by each of them in one k-th of all orders.
    share = F.expr(f"{factorial(len(filters))} div greatest(bit_count(bits), 1)")
    return each.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("bits") == F.col("own")).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"), total(fails, share).alias("shapley"))
