"""Connected components against union-find on small graphs."""

import random

import pytest

from emberpanel.operators.graph import connected_components


def brute_components(n, edges):
    root = list(range(n))
    for _ in range(n):
        before = root.copy()
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            return dict(enumerate(root))


def components(spark, n, edges, **options):
    links = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(spark.range(n).toDF("node"), links, **options).collect()}


@pytest.mark.parametrize("few_links", [0, 20_000])
def test_long_chains_settle(spark, few_links):
    """A chain whose numbers lie in disorder would need dozens of rounds of passing labels to neighbours."""
    order = list(range(400))
    random.Random(5).shuffle(order)
    got = components(spark, 402, [*zip(order, order[1:]), (401, 401)], few_links=few_links)
    assert got == {i: 0 for i in range(400)} | {400: 400, 401: 401}


def test_both_ways_agree_with_union_find(spark):
    draw = random.Random(6)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(230)] + [(7, i) for i in range(250, 300)]
    expected = brute_components(300, edges)
    assert components(spark, 300, edges) == components(spark, 300, edges, few_links=10) == expected


def test_no_links(spark):
    assert components(spark, 3, []) == {0: 0, 1: 1, 2: 2}
