"""Cluster linked rows into connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import configure_executors
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.staging import stage, stage_with_count, temporary_stages

#: Maximum number of links a task holds in memory.
LINKS_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Merge the sets containing ``src[i]`` and ``dst[i]`` for each ``i``."""
        while (is_disjoint := self.roots[src] != self.roots[dst]).any():
            src = self.roots[src[is_disjoint]]
            dst = self.roots[dst[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def find_clusters(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Map each ``node`` in the links (``a``, ``b``) to ``cluster``, its smallest reachable node.

    Each task first contracts a bounded partition of the links in memory. Nodes that appear in
    multiple partitions connect the local clusters, and :func:`connected_components` resolves that
    smaller graph.
    """
    configure_executors(links.sparkSession)
    with temporary_stages() as keep:
        links, num_links = stage_with_count(links.select("a", "b"))
        num_partitions = num_links // links_per_task + 1
        local_clusters = (
            links.repartitionByRange(num_partitions, "a", "b")
            if num_partitions > 1
            else links.coalesce(1)
        )
        local_clusters = stage(
            local_clusters.mapInArrow(_contract_links, "node long, cluster long")
        )
        if num_partitions == 1:
            return keep(local_clusters)

        min_roots = stage(
            local_clusters.groupBy("node").agg(F.min("cluster").alias("root"))
        )
        cluster_links = lookup(local_clusters, min_roots, "node").selectExpr(
            "cluster AS a", "root AS b"
        )
        components = connected_components(cluster_links).selectExpr(
            "node AS root", "component"
        )
        resolved = lookup(min_roots, stage(components), "root")
        return keep(
            stage(resolved.selectExpr("node", "coalesce(component, root) AS cluster"))
        )


def _contract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.unite(*node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "cluster": nodes[union_find.roots]})
