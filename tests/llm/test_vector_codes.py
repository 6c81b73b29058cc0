"""Vector codes against a plain comparison of every part with every entry."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import queries
from tidemark.llm.vector_codes import Tree, code_of, learn_codebooks, nearest


def codes_by_hand(vectors, entries=64, parts=16, rounds=2):
    """Codes, errors and codebooks of ``vectors``, given in the order of their ids."""
    steps = np.array([[math.floor(x * 256) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = steps[:entries].transpose(1, 0, 2).copy()

    def closest():
        far = ((steps[:, :, None] - books[None]) ** 2).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        numbers, _ = closest()
        for part in range(parts):
            for entry in range(books.shape[1]):
                mine = steps[numbers[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    numbers, errors = closest()
    return ["".join(f"{n:02x}" for n in row) for row in numbers], errors.tolist(), books


def test_tree_search_equals_plain_search():
    rng = np.random.default_rng(3)
    for n, m in ((1, 1), (5, 3), (1000, 64), (777, 37)):
        points, entries = rng.integers(-9, 9, (n, 3)), rng.integers(-9, 9, (m, 3))
        far = ((points[:, None] - entries) ** 2).sum(axis=2)
        tree = Tree(points, 16)
        chosen, count, total = nearest(tree, Tree(entries, 1), m)
        found = np.zeros(n, int)
        found[tree.order[tree.real]] = chosen[tree.real]
        assert found.tolist() == far.argmin(axis=1).tolist()
        assert count.tolist() == np.bincount(found, minlength=m).tolist()
        assert all((total[i] == points[found == i].sum(axis=0)).all() for i in range(m))


def test_codes_of_a_table_with_odd_rows(spark, tmp_dir):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 32)), 2).tolist()
    vectors[10] = vectors[11] = vectors[200]
    rows = [(i, v, [None, 0, 1][i % 3], "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, "x"), (1001, [None] + [0.0] * 31, 1, "x"), (1002, [float("nan")] * 32, 1, "x"),
           (1003, [float("-inf")] * 32, 1, "x")]
    spark.createDataFrame([*odd, *reversed(rows)], "vec_id long, embedding array<double>, label int, code string").repartition(
        5).write.parquet(f"{tmp_dir}/embeddings.parquet")
    codes, errors, _ = codes_by_hand(vectors)
    found = queries.vector_code_table(spark, tmp_dir).orderBy("vec_id").collect()
    assert [r["code"] for r in found] == codes and [r["error"] for r in found] == errors
    assert all(r["label_error"] == sum(errors[r["vec_id"] % 3::3]) for r in found)


def test_few_long_and_extreme_vectors(spark):
    rows = spark.createDataFrame([(1, [1e30] * 5), (2, [-1e30] * 5), (2, [0.5] * 3), (None, [0.25] * 5), (3, [])],
                                 "vec_id int, v array<double>")
    books = learn_codebooks(rows, "v", by="vec_id", parts=2)
    assert books.entries.shape == (2, 3, 3)
    found = {r["v"][0] if r["v"] else None: r["c"] for r in rows.select("v", code_of(F.col("v"), books).alias("c")).collect()}
    assert found[1e30]["code"] == "0000" and found[-1e30]["code"] == "0101" and found[0.25]["code"] == "0202"
    assert found[0.5] is None and found[None] is None and found[0.25]["error"] == 0
    assert learn_codebooks(rows.limit(0), "v", by="vec_id") is None


def test_an_empty_table_has_no_codes(spark, tmp_dir):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_dir}/embeddings.parquet")
    found = queries.vector_code_table(spark, tmp_dir)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and found.isEmpty()
