"""Connected components by iterative graph contraction.

Each task finds the local components of its own edges and picks a root (the ``leader`` column) for each.
A node assigned different roots by different tasks links those roots in the next, much smaller graph.
Roots are chosen by hash, so node id order cannot slow convergence on long chains.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmosaic.operators.joins import lookup_join
from tripmosaic.sources.scratch import materialise

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in the (source, target) edges to a ``component``, identified by a member's id.

    Edges are undirected and may contain duplicates. An isolated node needs a self-loop. A high-degree
    node is shuffled once per chunk, regardless of its edge count. Each iteration is materialised, which
    keeps query plans short and limits recomputation after executor loss to part of one iteration.
    """
    node_window = "OVER (PARTITION BY node ORDER BY xxhash64(leader))"
    mappings, remaining_edges = [], None
    while remaining_edges != 0:
        hashed_df = edges.selectExpr(
            "source", "target", "xxhash64(source) AS a", "xxhash64(target) AS b"
        )
        # Sort so that a retried task produces the same chunks and the same roots.
        roots_df = hashed_df.sortWithinPartitions("target", "source").mapInArrow(
            partial(_find_local_roots, chunk_rows=edges_per_chunk),
            "node bigint, leader bigint",
        )
        iteration_df = materialise(
            roots_df.selectExpr(
                "*",
                f"first(leader) {node_window} AS component",
                f"row_number() {node_window} AS place",
            )
        )
        node_count, remaining_edges = iteration_df.selectExpr(
            "count_if(place = 1)", "count_if(leader != component)"
        ).first()
        mappings.append(
            (iteration_df.filter("place = 1").select("node", "component"), node_count)
        )
        edges = iteration_df.filter("leader != component").selectExpr(
            "leader AS source", "component AS target"
        )
        edges = edges.coalesce(max(1, math.ceil(remaining_edges / edges_per_chunk)))

    # A root absent from later iterations keeps its id. Resolve in reverse to join the small tables first.
    resolved_df, resolved_count = mappings.pop()
    for mapping_df, row_count in reversed(mappings):
        lookup_df = resolved_df.selectExpr("node AS component", "component AS final")
        joined_df = lookup_join(mapping_df, lookup_df, ["component"], resolved_count)
        resolved_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        resolved_count = row_count
    return resolved_df


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest reachable node id for each node 0 to ``num_nodes - 1`` of an in-memory graph."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, chunk_rows):
        source, target, *hashes = (column.to_numpy() for column in chunk.columns)
        _, first_indices, endpoints = np.unique(
            np.concatenate(hashes), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([source, target])[first_indices]
        roots = local_connected_components(len(nodes), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "leader": nodes[roots]})


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*buffer.to_batches(), batch] if buffer else [batch]
        )
        while len(buffer) >= chunk_rows:
            yield buffer[:chunk_rows]
            buffer = buffer[chunk_rows:]
    if buffer:
        yield buffer
