"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration ranks the
nodes randomly and merges every node into the lowest-ranked node of its neighbourhood, which removes at least a
quarter of the nodes on average. Even long chains therefore converge in a logarithmic number of iterations.
Here the neighbourhood is a node's whole component within one task's edges, which shrinks the graph much faster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join
from coverlake.session import register_module_by_value
from coverlake.sources.scratch import materialize

register_module_by_value(__name__)


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by one of its nodes."""
    edges = materialize(edges.select("a", "b"))
    leader_maps = []
    while num_tasks := math.ceil(edges.count() / edges_per_task):
        leader_map = materialize(
            _find_leaders(
                edges.coalesce(num_tasks), edges_per_task, seed=len(leader_maps)
            )
        )
        leader_maps.append(leader_map)
        if num_tasks == 1:
            break
        for endpoint in ("a", "b"):
            edges = (
                lookup_join(edges, leader_map.toDF(endpoint, "_leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("_leader", endpoint)
            )
        edges = materialize(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    # Compose the node-to-leader mappings in reverse order, from the smallest table to the largest.
    labels = leader_maps.pop() if leader_maps else edges
    for leader_map in reversed(leader_maps):
        joined_df = lookup_join(
            leader_map, labels.toDF("leader", "_final"), "leader", "left"
        )
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(_final, leader) AS leader")
        )
    return labels.toDF("node", "component")


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node in the component of each node ``0 .. num_nodes - 1`` of an in-memory graph."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_leaders(edges: DataFrame, at_once: int, seed: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` it is merged into, processing about ``at_once`` edges per batch."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    local_leaders = ranked_edges.mapInArrow(
        partial(_find_partition_leaders, at_once),
        f"node {node_type}, leader {node_type}, rank BIGINT",
    )
    return local_leaders.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("leader")
    )


def _find_partition_leaders(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= at_once:
            yield _find_batch_leaders(pa.concat_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffer:
        yield _find_batch_leaders(pa.concat_batches(buffer))


def _find_batch_leaders(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a batch of edges to the lowest-ranked node of its component within that batch."""
    endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
    nodes = endpoints.dictionary
    node_idx = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[node_idx] = np.concatenate([batch["rank_a"], batch["rank_b"]])
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[node_idx], 2)
    leaders = rank_order[find_component_roots(src, dst, len(nodes))]
    return pa.record_batch(
        {
            "node": nodes.take(rank_order),
            "leader": nodes.take(leaders),
            "rank": ranks[leaders],
        }
    )
