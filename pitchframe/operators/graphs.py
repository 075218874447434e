"""Iterative algorithms on graphs of names. Both converge in O(log n) iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.relational import skew_safe_join, union_by_name
from pitchframe.workspace import materialize, materialize_with_metrics


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``source`` to ``target`` pointers, one per source, to each chain's terminal node.

    A terminal node has no pointer or points to itself. Returns ``source``, ``end`` and ``hops``;
    the last two are null if the source leads to a cycle. Uses pointer jumping to double the path
    length in each iteration. If an iteration resolves no chains, only cycles remain.
    """
    is_self_loop = F.col("source") == F.col("target")
    paths = pointers.filter(~is_self_loop).select(
        "source",
        "target",
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("ended"),
    )
    unresolved_count = None
    while unresolved_count != 0:
        successors = paths.select(
            F.col("source").alias("target"),
            F.struct("target", "hops", "ended").alias("next"),
        )
        extended_paths = skew_safe_join(
            paths.filter(~F.col("ended")), successors, "target"
        ).select(
            "source",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("next.hops")).alias("hops"),
            F.coalesce("next.ended", F.lit(True)).alias("ended"),
        )
        paths, metrics = materialize_with_metrics(
            union_by_name([paths.filter("ended"), extended_paths]),
            under_way=F.count_if(~F.col("ended")),
        )
        if metrics["under_way"] == unresolved_count:
            break
        unresolved_count = metrics["under_way"]

    endpoints = paths.select(
        "source",
        F.when(F.col("ended"), F.col("target")).alias("end"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )
    self_loops = pointers.filter(is_self_loop).select(
        "source", F.col("target").alias("end")
    )
    return union_by_name([endpoints, self_loops.withColumn("hops", F.lit(0))])


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of ``source``-``target`` edges.

    Returns ``node`` and ``component``, a representative node of the component. Nodes with only a
    self-loop are omitted. Each iteration merges every node into the neighbour with the lowest
    hash, which contracts even long paths by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    links = links.select("source", "target")
    edges = union_by_name([links, links.toDF("target", "source")])
    edges = edges.filter(F.col("source") != F.col("target"))
    mappings = []
    for iteration in count():
        ranked_endpoints = [
            F.struct(
                F.xxhash64(F.lit(iteration), endpoint).alias("rank"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        ]
        mapping = materialize(
            edges.groupBy(F.col("source").alias("node")).agg(
                F.min(F.least(*ranked_endpoints))["node"].alias("component")
            )
        )
        mappings.append(mapping)
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mapping), left=F.count("*")
        )
        if not metrics["left"]:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = skew_safe_join(
            mapping, labels.toDF("component", "later"), "component"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return labels


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = skew_safe_join(edges, mapping.toDF(endpoint, "component"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges.filter(F.col("source") != F.col("target")).distinct()
