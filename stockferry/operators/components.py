"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node it is known to be connected to, then drops self-loops.
Direct neighbours alone shrink the graph by a constant factor on average, so a path of n nodes takes about log n
iterations. Each task also runs union-find on its local chunk of edges, which avoids most of the later iterations.
Edges are never grouped by node or component, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.operators.joins import lookup_join
from stockferry.operators.shaping import create_literal_df
from stockferry.runtime import Workspace

MAX_EDGES_PER_CHUNK = 1_000_000


def build_star_edges(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Link each node (`b`) to the smallest node with the same key (`a`), which avoids generating all pairs."""
    min_nodes_df = df.groupBy(key).agg(F.min(node_col).alias("a"))
    return lookup_join(df, min_nodes_df, key).withColumnRenamed(node_col, "b")


def connected_components(
    edges: DataFrame, chunk_size: int = MAX_EDGES_PER_CHUNK
) -> DataFrame:
    """Label each non-isolated `node` in the edge list (`a`, `b`) with the smallest node id in its `component`.

    Node ids are 64-bit integers. A task holds at most about `chunk_size` edges in memory.
    """
    with Workspace(edges.sparkSession) as workspace:
        mappings = []
        edges = workspace.stash(_normalize_edges(edges))
        while edge_count := edges.count():
            # Full chunks contract the most, and the loop ends once all edges fit in a single chunk.
            coalesced_df = edges.coalesce(math.ceil(edge_count / chunk_size))
            mapping_df = workspace.stash(
                _choose_representatives(coalesced_df, len(mappings), chunk_size)
            )
            mappings.append(mapping_df)
            if edge_count <= chunk_size:
                break
            contracted_df = workspace.stash(
                _normalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges, "a", mapping_df), "b", mapping_df
                    )
                )
            )
            workspace.release(edges)
            edges = contracted_df
        if not mappings:
            return create_literal_df(
                workspace.spark, [], edges.toDF("node", "component").schema
            )

        # Later mappings are smaller, so composing in reverse order joins each large mapping only once.
        representatives_df = mappings.pop()
        for mapping_df in reversed(mappings):
            representatives_df = workspace.stash(
                _relabel_nodes(mapping_df, "leader", representatives_df)
            )
        component_ids_df = representatives_df.groupBy("leader").agg(
            F.min("node").alias("component")
        )
        return workspace.keep(
            lookup_join(representatives_df, component_ids_df, "leader", "inner").drop(
                "leader"
            )
        )


def attach_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component id. Isolated nodes use their own id."""
    return lookup_join(df, components.toDF(node_col, output_col), node_col).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_local_representatives(chunk: pa.Table) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (column.to_numpy() for column in chunk.columns)
        ranks, first_indices, endpoints = np.unique(
            np.append(rank_a, rank_b), return_index=True, return_inverse=True
        )
        nodes = np.append(a, b)[first_indices]
        root = np.arange(len(ranks))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[root], "rank": ranks[root]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield find_local_representatives(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield find_local_representatives(pa.Table.from_batches(buffer))

    ranked_df = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    candidates_df = ranked_df.mapInArrow(
        process_partition, "node bigint, leader bigint, rank bigint"
    )
    return candidates_df.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df,
        mapping_df.select(F.col("node").alias(column), F.col("leader").alias("_moved")),
        column,
    )
    return joined_df.withColumn(column, F.coalesce("_moved", column)).select(
        *df.columns
    )
