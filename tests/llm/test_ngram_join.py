"""The similarity join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tidemark.llm.ngram_join import Threshold, deal_pairs, link_sets, similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_hand(rows, percent, size):
    """``doc_id`` to (n-grams, smallest reachable id), comparing every pair."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets.append(grams)
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
                  for i in range(len(rows)))


def made_up_rows(seed):
    """Texts made up for the test: copies, edited copies, shared passages, short and empty ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(30)]
    rows, texts = [], []
    for i in range(160):
        kind = rng.random()
        if texts and kind < 0.55:
            text = list(rng.choice(texts))
            for _ in range(rng.randint(0, max(1, len(text) // 25))):
                text[rng.randrange(len(text))] = rng.choice(words)
        elif kind < 0.7:
            text = [rng.choice(words) for _ in range(rng.randint(1, 12))]
        else:
            text = [rng.choice(words) for _ in range(rng.randint(20, 300))] + passage * (kind > 0.85)
        texts.append(text)
        rows.append((i * 3, rng.choice([" ", "\n", "\t "]).join(text).replace("w1", "W1")))
    return [*rows, (1000, None), (1001, ""), (1002, " \n "), (1003, rows[5][1]), (1004, rows[5][1])]


@pytest.mark.parametrize(("percent", "size", "block"), [(90, 3, 4_000_000), (80, 5, 4_000_000), (80, 3, 900)])
def test_groups_equal_a_comparison_of_all_pairs(spark, percent, size, block):
    rows = made_up_rows(percent + size)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_groups(docs, percent, size, block)
    assert sorted(map(tuple, found.collect())) == groups_by_hand(rows, percent, size)


def test_tables_without_rows_words_or_links(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, node string")
    assert similar_groups(docs).collect() == []
    docs = spark.createDataFrame([(None, None, "x"), (7, "one", None)], "doc_id long, text string, node string")
    assert sorted(map(tuple, similar_groups(docs).collect()), key=str) == [(7, 1, 7), (None, 0, None)]


def test_prefix_tree_finds_every_link_of_random_sets():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 60, 60).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 50 - i % 7, replace=False),
                                      rng.integers(0, 1 << 60, i % 9).astype(np.uint64)])) for i in range(80)]
    threshold = Threshold(80)
    group = link_sets(sets, threshold, cells=500)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                assert group[i] == group[j]


def test_sets_astray_meet_all_others_in_small_tasks(spark):
    astray = [node % 10 > 0 for node in range(300)]
    sets = spark.createDataFrame([(1, node, bytes(80), astray[node]) for node in range(300)],
                                 "candidate long, node long, grams binary, astray boolean")
    tasks = {}
    for row in deal_pairs(sets, block=1000).collect():
        tasks.setdefault((row["left"], row["right"]), []).append(row["node"])
    assert max(map(len, tasks.values())) * 10 <= 1600 and all(len(set(t)) == len(t) for t in tasks.values())
    met = {(a, b) for nodes in tasks.values() for a in nodes for b in nodes}
    assert all((a, b) in met for a in range(300) for b in range(300) if astray[a] or astray[b])


def test_rows_without_an_id_link_to_near_copies(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(None, " ".join(words)), (7, " ".join([*words[:-1], "other"])), (None, "quite another text")]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=80, size=3)
    assert sorted(map(tuple, found.collect()), key=str) == [(7, 198, 7), (None, 1, None), (None, 198, 7)]
