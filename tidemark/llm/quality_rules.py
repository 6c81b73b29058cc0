"""Quality rules with risk-controlled thresholds.

Each rule rejects texts whose measure lies above a cutoff.  Cutoffs are chosen
per stratum from labelled texts so that, with a stated confidence, few good
texts are rejected: a cutoff is admitted only if an exact binomial test on a
holdout of good texts shows its false-rejection rate to be under the limit.
The confidence is shared out over all tests made.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bytetext import Substrings, mix, pieces, text_buffer, word_bounds

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Measures of the rules, from the columns of ``measure``; high values are bad.
RULES: Mapping[str, str] = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
}


def measure(text: Column) -> Column:
    """A struct of the counts in ``COUNTS``; all are 0 for null and empty texts.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines
    with a word that equal an earlier line, ``n_repeat_words`` the words that
    lie in a window of three words found at least twice in the text.
    """

    def counts_of(column: pa.Array) -> pa.Array:
        found = [count_column(column.slice(a, b - a)) for a, b in pieces(column)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *(x[name] for x in found)])) for name in COUNTS],
            list(COUNTS))

    return F.arrow_udf(counts_of, f"struct<{','.join(f'{name}:long' for name in COUNTS)}>")(text)


def _repeats(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows in order: whether the same hash occurs earlier, or anywhere else, in the row's group."""
    keys = mix(hashes + mix(groups.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return later, any_other


def count_column(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text of a column."""
    data, offsets = text_buffer(column)
    n = len(column)
    starts, ends, texts = word_bounds(data, offsets)
    substrings = Substrings(data)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(np.int64)

    # Code points: bytes that don't continue a UTF-8 sequence; white space is one byte each.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = np.bincount(texts, characters[ends] - characters[starts], n).astype(np.int64)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_texts = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.minimum(np.append(line_starts[1:], len(data))[:len(line_starts)], offsets[line_texts + 1])
    # A line ends before its line break.
    line_ends = line_ends - (data[line_ends - 1] == 0x0A) if len(line_starts) else line_ends
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_texts = line_starts[filled], line_ends[filled], line_texts[filled]
    later, _ = _repeats(line_texts, substrings.hash(line_starts, line_ends))

    words = substrings.hash(starts, ends)
    covered = np.zeros(len(words), bool)
    if len(words) >= 3:
        windows = mix(mix(words[:-2]) + words[1:-1]) + words[2:]
        whole = texts[:-2] == texts[2:]
        _, repeated = _repeats(texts[:-2][whole], windows[whole])
        first = np.flatnonzero(whole)[repeated]
        covered[first] = covered[first + 1] = covered[first + 2] = True
    return {
        "n_words": np.bincount(texts, minlength=n).astype(np.int64),
        "word_chars": word_chars,
        "n_symbols": total(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_texts, later, n).astype(np.int64),
        "n_repeat_words": np.bincount(texts, covered, n).astype(np.int64),
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    return min(1.0, math.fsum(map(math.exp, logs)))


def choose_cutoffs(measured: DataFrame, stratum: str, good: Column, rules: Mapping[str, str] = RULES,
                   limit: float = 0.05, confidence: float = 0.95, steps: int = 24) -> dict[tuple, float]:
    """The lowest admitted cutoff of each (stratum, rule); rules without one are left out.

    ``measured`` holds labelled texts with the counts of ``measure``.  Half of
    the good texts (by a hash of ``doc_id``) propose ``steps`` cutoffs per rule
    and stratum: quantiles in their upper tail.  The other half tests them.
    ``limit`` bounds the share of good texts that all rules of a stratum reject
    together, and is shared out evenly to the rules.  ``confidence`` is the
    probability that all bounds hold.  What it leaves for errors is shared out to
    all strata and rules; each tests its cutoffs from the highest down and stops at
    the first that fails, which needs no further correction.  A stratum with too few good texts gets no cutoff, so
    nothing in it is rejected.  Nulls form a stratum.
    """
    tall = (measured.where(good)
            .select(F.col(stratum).alias("_s"), (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("_propose"),
                    F.explode(F.create_map(*[x for name, rule in rules.items()
                                             for x in (F.lit(name), F.expr(rule).cast("double"))]))
                    .alias("_rule", "_x")))
    tails = [1 - 0.5 * 0.75 ** i for i in range(steps)]
    proposed = (tall.where("_propose").groupBy("_s", "_rule")
                .agg(F.array_distinct(F.percentile_approx("_x", tails, 10_000)).alias("_cutoffs"))
                .select("_s", "_rule", F.explode("_cutoffs").alias("_cutoff")))
    tested = tall.where(~F.col("_propose")).alias("t").join(
        proposed.alias("p"), F.expr("t._s <=> p._s and t._rule = p._rule"))
    rows = (tested.groupBy("p._s", "p._rule", "p._cutoff")
            .agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("_x") > F.col("_cutoff")).cast("int")).alias("k"))
            .collect())
    chosen: dict[tuple, float] = {}
    tests = {(row["_s"], row["_rule"]) for row in rows}
    shares = len(tests)
    for row in sorted(rows, key=lambda r: -r["_cutoff"]):
        key = (row["_s"], row["_rule"])
        if key in tests and binomial_tail(row["k"], row["n"], limit / len(rules)) <= (1 - confidence) / shares:
            chosen[key] = row["_cutoff"]
        else:
            tests.discard(key)
    return chosen


def passes(cutoffs: Mapping[tuple, float], stratum: Column, rules: Mapping[str, str] = RULES) -> Column:
    """Whether a measured text lies at or under every cutoff of its stratum."""
    verdict = F.lit(True)
    for name, rule in rules.items():
        per = {s: cutoff for (s, r), cutoff in cutoffs.items() if r == name}
        limit = F.lit(math.inf)
        for value, cutoff in per.items():
            limit = F.when(stratum.eqNullSafe(F.lit(value)), F.lit(cutoff)).otherwise(limit)
        verdict = verdict & (F.expr(rule) <= limit)
    return verdict
