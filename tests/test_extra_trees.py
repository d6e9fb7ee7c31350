"""Extra trees: the same model however the work is dealt out, and scores by a plain walk down the trees."""

import numpy as np
import pytest

from emberpanel.ml import extra_trees
from emberpanel.ml.extra_trees import Growth, forest_scores, grow_below, grow_forest, importances
from emberpanel.ml.random_forest import bin_edges, grow_random_forest
from emberpanel.sources.stages import WorkTables


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: the class follows the first feature, the second is noise, the third never varies.
    random = np.random.default_rng(7)
    made = [([float(a), float(b), 1.0], int(a + random.normal(0, 0.2) > 0.5)) for a, b in random.random((400, 2)).round(2)]
    return spark.createDataFrame(made, "x array<double>, y int").cache()


def grown(spark, rows, **settings):
    return grow_forest(rows, WorkTables(spark, "extra-trees-test"), (1.0, 2.0), trees=6, **settings)


def test_model_does_not_depend_on_how_work_is_dealt_out(spark, rows):
    whole = sorted(map(tuple, grown(spark, rows).collect()))
    assert whole == sorted(map(tuple, grown(spark, rows.repartition(5), node_rows=60).collect()))


def test_scores_are_mean_leaf_values(spark, rows):
    nodes = grown(spark, rows, max_depth=6, min_leaf=5)
    table = {(n.tree, n.node): n for n in nodes.collect()}
    assert max(node for _, node in table) < 2 ** 7

    def walk(tree, x, node=1):
        found = table[tree, node]
        return found.value if found.feature < 0 else walk(tree, x, 2 * node + (x[found.feature] > found.cut))

    scored = forest_scores(rows.withColumn("kept", rows.x), nodes).collect()
    assert len(scored) == 400
    for row in scored:
        assert row.score == pytest.approx(np.mean([walk(tree, row.kept) for tree in range(6)]))
    assert np.mean([(row.score > 0.5) == row.y for row in scored]) > 0.8
    first, noise, constant = importances(nodes, 3)
    assert first > noise > constant == 0


def test_scoring_leaves_the_trees_on_the_executors(spark, rows, monkeypatch):
    nodes = grown(spark, rows).cache()
    expected = sorted(r.score for r in forest_scores(rows, nodes).collect())

    def refuse(table):
        raise AssertionError("a table of nodes was brought to the driver")

    monkeypatch.setattr(type(nodes), "toPandas", refuse)
    monkeypatch.setattr(extra_trees, "BLOCK_NODES", 100)
    assert sorted(r.score for r in forest_scores(rows.repartition(3), nodes).collect()) == pytest.approx(expected)


def test_random_forest_is_the_same_table_however_dealt_out(spark, rows):
    known = rows.selectExpr("xxhash64(x) AS id", "x", "y")

    def forest(rows, **settings):
        return grow_random_forest(rows, WorkTables(spark, "random-forest-test"), (1.0, 2.0), trees=6, **settings)

    nodes = forest(known, max_depth=4).cache()
    assert sorted(map(tuple, nodes.collect())) == sorted(map(tuple, forest(known.repartition(3), max_depth=4, node_rows=150).collect()))
    assert nodes.where("node >= 32").isEmpty() and nodes.select("tree").distinct().count() == 6
    # Samples differ, so the trees do; cuts are values of the rows.
    assert nodes.where("node = 1").select("value").distinct().count() > 1
    assert {n.cut for n in nodes.where("feature >= 0").collect()} <= {v for r in known.collect() for v in r.x}
    scored = forest_scores(known, nodes).collect()
    assert np.mean([(row.score > 0.6) == row.y for row in scored]) > 0.85


def test_rows_stay_in_order_of_their_nodes():
    # Unordered rows would have to be sorted at every level, which takes most of the time on large tables.
    random = np.random.default_rng(3)
    x, levels = random.random((500, 4)), []

    class Watched(Growth):
        def left_counts(self, x, y, group, feature, cut):
            levels.append(group)
            return super().left_counts(x, y, group, feature, cut)

    nodes = grow_below(x, (x[:, 0] > random.random(500)).astype(np.int64), 0, 1, Watched((1.0, 1.0), 2))
    assert len(levels) > 5 and len(nodes) > 100
    assert all((np.diff(group) >= 0).all() for group in levels)


def test_bin_edges_take_a_small_plan(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("transform(sequence(1, 19), k -> double(id * k)) AS x")
    plans, collect = [], type(rows).collect

    def noted(table):
        plans.append(table._jdf.queryExecution().logical().toString())
        return collect(table)

    monkeypatch.setattr(type(rows), "collect", noted)
    edges = bin_edges(rows)
    assert [len(own) for own in edges] == [63] * 19 and [own[0] for own in edges] == [edges[0][0] * k for k in range(1, 20)]
    assert sum(plan.count("percentile_approx") for plan in plans) == 1
