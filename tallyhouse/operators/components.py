"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import HotKeySample, lookup
from tallyhouse.operators.staging import release, stage, stage_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component`` (smallest node) and ``component_size``.

    ``edges`` has columns ``a`` and ``b``. Each iteration merges every node into its lowest-hash
    neighbor, removing a constant fraction of nodes regardless of path length. No step collects
    an adjacency list or a component, so high-degree nodes and giant components are safe.
    """
    mappings = []
    edges, edge_count = stage_with_count(_normalize_edges(edges))
    while edge_count or not mappings:
        # Use each seed twice so all of a hub's neighbors can merge with it in the second iteration.
        mapping = stage(_lowest_neighbors(edges, seed=len(mappings) // 2))
        mappings.append(mapping)
        contracted = edges
        sample = HotKeySample(edges, "a", "b")
        for endpoint in ("a", "b"):
            contracted = lookup(
                contracted,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                sample=sample,
            )
        next_edges, edge_count = stage_with_count(
            _normalize_edges(contracted.selectExpr("new_a AS a", "new_b AS b"))
        )
        release(edges)
        edges = next_edges

    roots = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        resolved = lookup(mapping, roots.toDF("target", "root"), "target")
        roots = resolved.selectExpr("node", "coalesce(root, target) AS target")
    roots = stage(roots)
    release(edges, *mappings)
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(roots, components, "target").drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate."""
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _lowest_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash merge ``target`` among itself and its neighbors."""
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS lower",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(lower, xxhash64({seed}, lower)) AS target"))
    )
