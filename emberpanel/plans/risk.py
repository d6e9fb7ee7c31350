"""Risk-sorting and map jobs: unit probabilities, ELECTRE Tri-B classes, map table, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberpanel.operators import electre
from emberpanel.operators.graph import connected_components
from emberpanel.operators.outline import dissolved_rings
from emberpanel.operators.spatial import undirected_edges
from emberpanel.plans import staged
from emberpanel.plans.duckdb_sql import CLEAN, FEATURES, LOCATED, PANEL_PREFIX, with_ctes
from emberpanel.plans.evaluation import standin_scores

_PROBS_SQL = PANEL_PREFIX + """,
probs AS (
  SELECT unit_id, avg(CAST(focos_lag1 AS DOUBLE) / (CAST(focos_lag1 AS DOUBLE) + threshold_mun + 1.0)) AS prob,
         count(*) AS months
  FROM panel GROUP BY unit_id
),
prof AS (
  SELECT min(prob) AS pmin, max(prob) AS pmax,
         min(prob) + (max(prob) - min(prob)) * 0.30 AS b1, min(prob) + (max(prob) - min(prob)) * 0.55 AS b2,
         min(prob) + (max(prob) - min(prob)) * 0.88 AS b3,
         (max(prob) - min(prob)) * 0.10 AS q, (max(prob) - min(prob)) * 0.20 AS p,
         (max(prob) - min(prob)) * 0.60 AS v, CAST(0.65 AS DOUBLE) AS lambda, max(prob) = min(prob) AS degenerate
  FROM probs
),
diffs AS (
  SELECT u.unit_id, u.prob, x.k, x.b - u.prob AS diff, prof.q, prof.p, prof.v
  FROM probs u, prof, LATERAL (SELECT unnest([1, 2, 3]) AS k, unnest([prof.b1, prof.b2, prof.b3]) AS b) x
),
cd AS (
  SELECT *, CASE WHEN diff <= q THEN 1.0 WHEN diff >= p THEN 0.0 ELSE (p - diff) / (p - q) END AS c,
            CASE WHEN diff <= p THEN 0.0 WHEN diff >= v THEN 1.0 ELSE (diff - p) / (v - p) END AS d
  FROM diffs
),
classes AS (
  SELECT unit_id, prob, CAST(coalesce(max(k) FILTER (WHERE
           CASE WHEN d > c THEN CASE WHEN c < 1 THEN c * (1 - d) / (1 - c) ELSE 0.0 END ELSE c END >= 0.65), 0) AS INT)
         AS class_rank
  FROM cd GROUP BY unit_id, prob
),
labelled AS (
  SELECT unit_id, prob, ['Low', 'Moderate', 'High', 'Critical'][class_rank + 1] AS class, class_rank FROM classes
)"""


def _unit_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    return electre.unit_probabilities(standin_scores(spark, data_dir, "all"))


def unit_mean_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stand-in probability per unit over all its panel months, and the month count."""
    return _unit_probs(spark, data_dir).select("unit_id", "prob", "months")


UNIT_MEAN_PROBABILITY_SQL = _PROBS_SQL + "\nSELECT unit_id, prob, months FROM probs"


def probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of unit probabilities."""
    return electre.probability_quantiles(_unit_probs(spark, data_dir))


PROBABILITY_QUANTILES_SQL = _PROBS_SQL + """
SELECT min(prob) AS pmin, quantile_cont(prob, 0.25) AS p25, quantile_cont(prob, 0.5) AS p50,
       quantile_cont(prob, 0.75) AS p75, max(prob) AS pmax FROM probs"""


def electre_profiles(spark: SparkSession, data_dir: str, calibrated: bool = True) -> DataFrame:
    """Class profiles and q, p, v thresholds scaled to the unit probability range."""
    return electre.profiles(_unit_probs(spark, data_dir), calibrated)


ELECTRE_PROFILES_SQL = _PROBS_SQL + "\nSELECT * FROM prof"


def electre_tri_b_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / Moderate / High / Critical per unit by the pessimistic outranking rule."""
    probs = _unit_probs(spark, data_dir)
    return electre.classify(probs, electre.profiles(probs))


ELECTRE_TRI_B_CLASSES_SQL = _PROBS_SQL + "\nSELECT unit_id, prob, class, class_rank FROM labelled"


def risk_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and share per risk class, all four classes listed."""
    return electre.class_distribution(electre_tri_b_classes(spark, data_dir))


RISK_CLASS_DISTRIBUTION_SQL = _PROBS_SQL + """,
grid AS (SELECT * FROM (VALUES ('Low', 0), ('Moderate', 1), ('High', 2), ('Critical', 3)) g(class, class_rank))
SELECT g.class, CAST(g.class_rank AS INT) AS class_rank, count(l.unit_id) AS units,
       coalesce(count(l.unit_id) / nullif((SELECT count(*) FROM labelled), 0), 0.0) AS share
FROM grid g LEFT JOIN labelled l USING (class) GROUP BY g.class, g.class_rank"""


def risk_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unit polygon with probability, class and display colour (NULL without class)."""
    units = staged.units(spark, data_dir).select("unit_id", "name", "parts")
    classes = electre_tri_b_classes(spark, data_dir)
    return units.join(classes, "unit_id", "left").select(
        "unit_id", "name", "parts", "prob", "class", "class_rank", electre.colour(F.col("class")).alias("colour"))


RISK_MAP_TABLE_SQL = _PROBS_SQL + """
SELECT u.unit_id, u.name, u.parts, l.prob, l.class, l.class_rank,
       CASE l.class WHEN 'Low' THEN '#2ecc71' WHEN 'Moderate' THEN '#fdfd96' WHEN 'High' THEN '#f39c12'
                    WHEN 'Critical' THEN '#e74c3c' END AS colour
FROM unit_rows u LEFT JOIN labelled l USING (unit_id)"""


def touching_units(units: DataFrame) -> DataFrame:
    """a, b: units sharing at least one undirected edge with exactly equal endpoints.

    Each shared edge links its units to the edge's smallest unit id (a star, not all
    pairs), which keeps connectivity while staying linear in the number of edges.
    """
    edges = undirected_edges(units).distinct()
    key = ["x1", "y1", "x2", "y2"]
    first = edges.groupBy(*key).agg(F.min("unit_id").alias("first"))
    return (
        edges.join(first, key).where(F.col("unit_id") != F.col("first"))
        .select(F.col("first").alias("a"), F.col("unit_id").alias("b")).distinct()
    )


def risk_clusters(units: DataFrame, classes: DataFrame, min_rank: int = 2) -> DataFrame:
    """unit_id, cluster_id, cluster_units: units of at least ``min_rank``, grouped where they share an edge.

    Other units are left out before edges are compared, so that they cannot stand between two risky ones.
    """
    risky = classes.where(F.col("class_rank") >= min_rank).select("unit_id")
    pairs = touching_units(units.join(risky, "unit_id", "left_semi"))
    comps = connected_components(risky.withColumnRenamed("unit_id", "node"), pairs)
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return comps.select(F.col("node").alias("unit_id"), F.col("component").alias("cluster_id"),
                        size.alias("cluster_units"))


def critical_risk_clusters(spark: SparkSession, data_dir: str, min_rank: int = 2) -> DataFrame:
    """High and Critical units grouped into regions of units sharing a boundary edge."""
    return risk_clusters(staged.units(spark, data_dir), electre_tri_b_classes(spark, data_dir), min_rank)


_UNDIRECTED_SQL = """
undirected AS (
  SELECT DISTINCT unit_id,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN x1 ELSE x2 END AS x1,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN y1 ELSE y2 END AS y1,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN x2 ELSE x1 END AS x2,
    CASE WHEN x1 < x2 OR (x1 = x2 AND y1 <= y2) THEN y2 ELSE y1 END AS y2
  FROM edges
)"""

CRITICAL_RISK_CLUSTERS_SQL = _PROBS_SQL + "," + _UNDIRECTED_SQL + """,
risky AS (SELECT unit_id FROM labelled WHERE class_rank >= 2),
links AS (
  SELECT DISTINCT e1.unit_id AS a, e2.unit_id AS b
  FROM undirected e1 JOIN undirected e2 USING (x1, y1, x2, y2)
  WHERE e1.unit_id <> e2.unit_id
    AND e1.unit_id IN (SELECT unit_id FROM risky) AND e2.unit_id IN (SELECT unit_id FROM risky)
),
reach AS (
  WITH RECURSIVE r(src, dst) AS (
    SELECT unit_id, unit_id FROM risky
    UNION
    SELECT r.src, l.b FROM r JOIN links l ON r.dst = l.a
  ) SELECT * FROM r
),
comp AS (SELECT src AS unit_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT unit_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_units FROM comp"""


def outer_edges(units: DataFrame) -> DataFrame:
    """x1, y1, x2, y2: undirected edges that occur once over all rings and parts of all units."""
    key = ["x1", "y1", "x2", "y2"]
    return undirected_edges(units).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1).select(*key)


def unit_outer_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of all units not shared by two units or parts: the dissolved outer boundary."""
    return outer_edges(staged.units(spark, data_dir))


UNIT_OUTER_BOUNDARY_SQL = with_ctes(FEATURES, _UNDIRECTED_SQL.replace("SELECT DISTINCT", "SELECT")) + """
SELECT x1, y1, x2, y2 FROM undirected GROUP BY ALL HAVING count(*) = 1"""


def dissolved_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed rings around the ground of all units, for the risk map; neighbours' vertices need not agree."""
    return dissolved_rings(staged.units(spark, data_dir))


def counts_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean detections inside units per state and month, with the state's share of the month."""
    counts = staged.counts(spark, data_dir)
    units = staged.units(spark, data_dir).select("unit_id", "state_code", "state_name")
    per_state = counts.join(units, "unit_id").groupBy("state_code", "data").agg(
        F.first("state_name").alias("state_name"), F.sum("focos").cast("long").alias("focos"),
        F.count(F.lit(1)).alias("units"))
    month_total = F.sum("focos").over(Window.partitionBy("data"))
    return per_state.select("state_code", "data", "state_name", "focos", "units",
                            (F.col("focos") / month_total).alias("share"))


COUNTS_BY_STATE_MONTH_SQL = with_ctes(FEATURES, CLEAN, LOCATED) + """,
per_state AS (
  SELECT u.state_code, c.data, any_value(u.state_name) AS state_name, CAST(sum(c.focos) AS BIGINT) AS focos,
         count(*) AS units
  FROM counts c JOIN unit_rows u USING (unit_id) GROUP BY u.state_code, c.data
)
SELECT state_code, data, state_name, focos, units, focos / sum(focos) OVER (PARTITION BY data) AS share
FROM per_state"""
