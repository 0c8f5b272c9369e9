"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Between steps, each task also contracts the edges in its partition into stars, in batches of bounded size. This is not
required for correctness, but it eliminates most iterations and avoids shuffling dense subgraphs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, when

from skipscan.llm.workers import Batches, map_batches
from skipscan.operators.joins import lookup_join
from skipscan.sources.scratch import materialize


def find_connected_components(
    adjacency_df: DataFrame, edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Root nodes are omitted.

    ``adjacency_df`` has two columns: a node and an array of some of its neighbours. Nodes are non-null longs.
    Self-loops, duplicate edges and edge direction do not affect the result.
    """

    def contract_partitions(df: DataFrame) -> DataFrame:
        return map_batches(
            df,
            "node long, root long",
            lambda batches: _contract_edge_batches(batches, edges_in_memory),
        )

    def deduplicate_and_contract(edges: DataFrame) -> DataFrame:
        return materialize(
            contract_partitions(edges.distinct().select("node", array("root")))
        )

    # Invariant from here on: every edge points from a larger node to a smaller root.
    edges = deduplicate_and_contract(contract_partitions(adjacency_df))
    while not _is_star_forest(edges):
        edges = deduplicate_and_contract(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return lookup_join(edges, min_neighbours, ["node"]).select(
        child_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return endpoints.groupBy("node").count().where("count > 1").count() == 0


def _contract_edge_batches(batches: Batches, flush_threshold: int) -> Batches:
    buffer, n_buffered = [], 0
    for batch in batches:
        nodes, neighbours = batch.columns
        buffer.append(
            np.stack(
                [
                    np.repeat(nodes.to_numpy(), neighbours.value_lengths()),
                    neighbours.flatten(),
                ]
            )
        )
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= flush_threshold:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node to the smallest node in its component, using tree hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})
