"""Connected components of an undirected graph held as an edge DataFrame.

The graph is contracted step by step. Every node points to its smallest neighbour, if that is smaller than the
node itself, and the pointers are followed to their ends. Then each edge joins the ends of its two nodes, and
edges within one component vanish, so that what is settled takes no part in the next step. The last few links
are joined in one task.

Every intermediate table is written and read back, so Spark plans each join from true sizes: small pointer tables
are broadcast, large ones shuffled, with crowded keys split by adaptive execution. A lost executor repeats one join.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberpanel.sources.stages import WorkTables

# So many links are few: less work for one task than planning another step for all of them.
FEW_LINKS = 20_000


def _joined(batches):
    """node, root for every node of the links that is not the smallest of its component."""
    root = {}

    def end(node):
        while root.setdefault(node, node) != node:
            root[node] = root[root[node]]
            node = root[node]
        return node

    schema = None
    for batch in batches:
        schema = pa.schema([pa.field("node", batch.schema.field("a").type), pa.field("root", batch.schema.field("a").type)])
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((end(a), end(b)))
            root[high] = low
    if schema:
        moved = [(node, end(node)) for node in list(root) if end(node) != node]
        yield pa.record_batch([pa.array(side, field.type) for side, field in zip(zip(*moved), schema)], schema=schema)


def _followed(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """``rows`` with the node in ``column`` replaced by the one it points to, if any."""
    to = pointers.select(F.col("node").alias(column), F.col("root").alias("_to"))
    return rows.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")


def _ends(pointers: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """node, root: where each chain of pointers ends. Every turn doubles how far the pointers reach."""
    turn = 0
    while True:
        to = pointers.select(F.col("node").alias("root"), F.col("root").alias("further"))
        further = work.save(pointers.join(to, "root", "left").select(
            "node", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"{name}-{turn}")
        pointers = further.select("node", "root")
        if further.where("moved").isEmpty():
            return pointers
        turn += 1


def connected_components(nodes: DataFrame, edges: DataFrame, few_links: int = FEW_LINKS) -> DataFrame:
    """node, component (smallest node id of its component), one row per distinct node.

    ``nodes`` has column ``node``; ``edges`` has ``a`` and ``b`` (either direction). Edges without both ends and
    loops count for nothing.
    """
    work = WorkTables(nodes.sparkSession, "components")
    step, found = 0, None
    links = work.save(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while not links.isEmpty():
        step += 1
        last = links.count() <= few_links
        if last:
            node = links.schema["a"].dataType.simpleString()
            pointers = work.save(links.coalesce(1).mapInArrow(_joined, f"node {node}, root {node}"), f"ends-{step}")
        else:
            pointers = work.save(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")), f"pointers-{step}")
            pointers = _ends(pointers, work, f"ends-{step}")
            moved = _followed(_followed(links, "a", pointers), "b", pointers).where("a != b")
            links = work.save(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), f"links-{step}")
        # Nodes settled earlier follow their root, which may have moved now.
        found = pointers if found is None else work.save(
            _followed(found, "root", pointers).select("node", "root").unionByName(pointers), f"found-{step}")
        if last:
            break
    nodes = nodes.select("node").distinct()
    if found is None:
        return nodes.withColumn("component", F.col("node"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
