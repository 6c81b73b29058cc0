"""Connected components against a union by hand."""

import random

from tidemark.llm.components import components


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(400, 440)] + [(500, 500)]
    group = {n: n for link in links for n in link}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    found = components(spark.createDataFrame(links, "a long, b long"))
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in found.collect() if r["node"] != r["component"]} == {
        n: g for n, g in group.items() if g != n}
    assert {r["node"] for r in found.collect()} == linked


def test_no_links_give_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
