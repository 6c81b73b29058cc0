"""Removal of repeated byte strings against a search by hand."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import suffix_dedup
from tidemark.llm.suffix_dedup import multikey_order, remove_repeats, whole_keys


def cut_by_hand(rows, length):
    """Per row in order: the bytes kept and the number of removed runs."""
    seen, found = set(), []
    for _, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((bytes(b for b, g in zip(data, gone, strict=True) if not g), runs))
    return found


def made_up_texts(seed):
    """Texts made up for the test: copies, edits, passages in new places, one repeated phrase."""
    rng = random.Random(seed)

    def prose(n):
        return "".join(rng.choice("abcdeé ß\n") for _ in range(n))

    passages = [prose(150), prose(101), prose(99), prose(400)]
    texts = []
    for _ in range(70):
        kind = rng.random()
        if texts and kind < 0.3:
            text = rng.choice(texts)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(text) + 1)
                text = text[:at] + prose(rng.randint(0, 4)) + text[at + rng.randint(0, 5):]
        elif kind < 0.6:
            text = prose(rng.randint(0, 300)) + rng.choice(passages) + prose(rng.randint(0, 90)) + rng.choice(passages)
        elif kind < 0.7:
            text = "ab, " * rng.randint(10, 90) + prose(20)
        else:
            text = prose(rng.randint(0, 700))
        texts.append(text)
    return texts


@pytest.mark.parametrize(("seed", "crowd"), [(1, 100_000), (2, 3)])
def test_removed_bytes_equal_a_search_by_hand(spark, seed, crowd, monkeypatch):
    rows = list(enumerate([*made_up_texts(seed), None, "", "é"]))
    if crowd == 3:
        monkeypatch.setattr("tidemark.llm.suffix_dedup.CROWD", crowd)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeats(docs).orderBy("doc_id").collect()
    assert [(bytes(r["kept"]), len(r["removed"])) for r in found] == cut_by_hand(rows, 100)


def test_repeated_and_null_ids_keep_their_own_texts(spark):
    long = "".join(map(str, range(100)))
    rows = [(None, long), (4, long), (4, "short"), (4, long + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["text"]): bytes(r["kept"]).decode() for r in remove_repeats(docs).collect()}
    assert found == {(4, long): long, (4, long + "!"): "!", (4, "short"): "short", (None, long): ""}
    assert remove_repeats(docs.limit(0)).collect() == []


def test_multikey_order_sorts_like_tuples():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 4, 500) for _ in range(4)]
    order = multikey_order(keys)
    assert [tuple(k[i] for k in keys) for i in order] == sorted(zip(*keys, strict=True))


def test_ranges_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "RANGE", 1000)
    docs = spark.range(100).selectExpr("id AS doc_id", "repeat('x', 1000) AS text")
    assert suffix_dedup.range_count(docs) == 100
    assert suffix_dedup.range_count(docs.limit(0)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_of_a_key_are_compared_together_and_few_keys_at_once():
    keys = np.sort(np.random.default_rng(1).integers(-50, 50, 5000))
    batches = [pa.record_batch({"key": keys[i:i + 30]}) for i in range(0, len(keys), 30)]
    tables = list(whole_keys(iter(batches), 1000))
    assert np.array_equal(np.concatenate([t["key"].to_numpy() for t in tables]), keys)
    seen = [set(t["key"].to_pylist()) for t in tables]
    assert sum(map(len, seen)) == len(set().union(*seen)) and len(tables) > 20
