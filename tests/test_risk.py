"""Risk-sorting jobs against their DuckDB reference SQL, plus rule properties."""

import pytest

from emberpanel.operators import electre
from emberpanel.operators.graph import connected_components
from emberpanel.plans import risk
from tests.helpers import assert_same

CASES = [
    (risk.unit_mean_probability, risk.UNIT_MEAN_PROBABILITY_SQL),
    (risk.probability_quantiles, risk.PROBABILITY_QUANTILES_SQL),
    (risk.electre_profiles, risk.ELECTRE_PROFILES_SQL),
    (risk.electre_tri_b_classes, risk.ELECTRE_TRI_B_CLASSES_SQL),
    (risk.risk_class_distribution, risk.RISK_CLASS_DISTRIBUTION_SQL),
    (risk.risk_map_table, risk.RISK_MAP_TABLE_SQL),
    (risk.critical_risk_clusters, risk.CRITICAL_RISK_CLUSTERS_SQL),
    (risk.unit_outer_boundary, risk.UNIT_OUTER_BOUNDARY_SQL),
    (risk.counts_by_state_month, risk.COUNTS_BY_STATE_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, tol=1e-9)


def test_classes_match_closed_form(spark):
    # With q < p < v the veto never changes a class, so the rule reduces to
    # a >= b_k - (p - lambda (p - q)); checked on a made-up spread of probabilities.
    probs = spark.createDataFrame([(f"u{i}", i / 97.0) for i in range(98)], "unit_id string, prob double")
    prof = electre.profiles(probs)
    got = {r["unit_id"]: r["class_rank"] for r in electre.classify(probs, prof).collect()}
    pr = prof.first()
    slack = pr["p"] - pr["lambda"] * (pr["p"] - pr["q"])
    for i in range(98):
        a = i / 97.0
        want = max([k for k in (1, 2, 3) if a >= pr[f"b{k}"] - slack - 1e-12] or [0])
        assert got[f"u{i}"] == want


def test_zero_range_is_all_critical(spark):
    probs = spark.createDataFrame([("a", 0.3), ("b", 0.3)], "unit_id string, prob double")
    prof = electre.profiles(probs)
    assert prof.first()["degenerate"] is True
    assert {r["class"] for r in electre.classify(probs, prof).collect()} == {"Critical"}


def test_classes_monotone_in_probability(spark):
    probs = spark.createDataFrame([(f"u{i}", (i * 37 % 101) / 101.0) for i in range(101)], "unit_id string, prob double")
    rows = sorted((r["prob"], r["class_rank"]) for r in electre.classify(probs, electre.profiles(probs)).collect())
    ranks = [r for _, r in rows]
    assert ranks == sorted(ranks)


def test_components_of_a_chain_and_islands(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "c"), ("f", "g")], "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}
