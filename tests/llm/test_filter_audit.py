"""The audit of filters against a loop over documents and orders."""

import re
from itertools import permutations

from tidemark.llm import filter_audit, queries


def failures_by_hand(docs):
    """The filters that each (id, text) fails."""
    found = []
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        copy = any((t or "") == (text or "") and i is not None and doc_id is not None and i < doc_id for i, t in docs)
        found.append({name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""),
            "D": re.search("[#$%&*|]", text or ""), "E": copy}.items() if failed})
    return found


def audit_by_hand(rows, labels):
    """One tuple for each part, order and step."""
    failed = failures_by_hand([(r[0], r[1]) for r in rows])
    table = []
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failed, strict=True) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                redundant = sum(name in f for _, f in mine) - len(gone)
                left = [(i, f) for i, f in left if name not in f]
                removed_by[name] += len(gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone), redundant,
                              sum(f == {name} for _, f in mine),
                              sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone),
                              sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)))
        table += [(*rest, removed_by[name]) for name, *rest in steps]
    return sorted(table)


def test_audit_equals_a_loop(spark, tmp_dir):
    long = " ".join(f"word{i}" for i in range(250))
    rows = [(1, long, "en"), (2, long, "en"), (3, long + " #", "en"), (4, "A B", "en"), (5, None, "de"), (6, "", None),
            (7, "a " * 300, "de"), (8, long.upper(), None), (9, long, ""), (9, "A B", "en"), (None, long, "en"),
            (10, "été\x0b\x1cété * " * 150, "de"), (12, "A B", "de"), (12, "A B", "de")]
    labels = {1: (1, 0), 2: (1, 1), 4: (0, 1), 5: (1, None), 7: (1, 1), 9: (None, 1)}
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, bits string").write.parquet(
        f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    found = queries.filter_interactions(spark, tmp_dir)
    assert sorted(map(tuple, found.collect())) == audit_by_hand(rows, labels)


def test_copies_of_a_common_text(spark):
    rows = [(i, "common" if i % 3 else f"text {i // 6}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'' AS part", "xxhash64(text) AS hash")
    found = sorted(r["doc_id"] for r in filter_audit.later_copies(docs).collect())
    seen, later = set(), []
    for i, text in rows:
        later += [i] if text in seen else []
        seen.add(text)
    assert found == later


def test_an_empty_table_gives_no_rows(spark, tmp_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    assert queries.filter_interactions(spark, tmp_dir).isEmpty()
