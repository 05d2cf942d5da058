"""Distributed connected components for graphs of any size and shape.

Each iteration merges components within each partition, then connects every node's larger neighbours
to its smallest one: the large-star step of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It converges when every component is a star centred on its smallest node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from threadmood.llm.batches import Columns, map_batches
from threadmood.operators.skew import salted_lookup
from threadmood.workspace import materialise

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` must have two non-null integer columns. Nodes with only self-loops are omitted.
    """
    current_edges = materialise(
        edges.toDF("child", "node").filter("child != node"), "edges"
    )
    n_partitions = current_edges.count() // edges_per_task + 1
    current_edges = current_edges.repartition(n_partitions, "child", "node")
    while True:
        current_edges = materialise(
            map_batches(current_edges, _merge, "child bigint, node bigint"), "stars"
        )
        symmetric_edges = current_edges.union(current_edges.select("node", "child"))
        nodes = symmetric_edges.groupBy("node").agg(
            least("node", F.min("child")).alias("component"),
            F.max("child").alias("highest"),
            count("*").alias("degree"),
        )
        nodes = materialise(nodes, "nodes")
        if nodes.filter("component < node AND component < highest").isEmpty():
            return nodes.select("node", "component")
        labelled_edges = salted_lookup(
            current_edges, nodes, "node", "degree", spread_by="child"
        )
        current_edges = labelled_edges.selectExpr(
            "child", "component AS node"
        ).repartition(n_partitions, "child")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Rewrite a partition's edges so each node points to the smallest in its local component."""
    edge_arrays = [np.stack([batch["child"], batch["node"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[root] != nodes
    yield {"child": nodes[is_child], "node": nodes[root[is_child]]}
