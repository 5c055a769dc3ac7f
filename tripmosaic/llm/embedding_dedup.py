"""Cluster near-duplicate embeddings into connected components by cosine similarity.

Exact duplicates are merged first. Multi-probe lattice hashing then finds candidate pairs, where one vector
probes the other's home cell, and each candidate is verified by cosine similarity in double precision. A
pair is counted only at its first collision, so tasks return counts and a spanning forest instead of pairs.

To handle skew, a hot cell is split into tiles that are compared in separate tasks. Its core, the vectors
within half the threshold angle of one pivot, forms a clique and needs no pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.clustering.components import (
    connected_components,
    local_connected_components,
)
from tripmosaic.functions.expressions import exprs
from tripmosaic.llm.batches import run_bounds, rebatch_by_group
from tripmosaic.llm.lattice import LatticeHash
from tripmosaic.operators.joins import lookup_join
from tripmosaic.sources.scratch import materialise, scratch_scope, temporary_copy
from tripmosaic.sources.small import create_small_df

TILE_ROWS = 512
# Maximum number of hot cells that get a pivot. The rest are compared exhaustively, with the same result.
MAX_PIVOTS = 256
MAX_BATCH_ROWS = 2_048
QUERY_BATCH_ROWS = 128

DIGEST = "struct(xxhash64(embedding) AS a, xxhash64(1, embedding) AS b) AS digest"
IS_USABLE = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
TILE_PAIR_KEYS = ["cell", "low_tile", "high_tile"]


def near_duplicate_vectors(
    embeddings: DataFrame,
    hashing: LatticeHash = LatticeHash(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Vectors that are null, empty or
    zero, or contain a null or non-finite element, have no links, and vectors of different dimensions are
    never linked. Duplicate rows count as separate vectors. Rows with a null id have ``kept`` set to false.
    Other columns are ignored.
    """
    rows = embeddings.selectExpr(
        "vec_id", "embedding", DIGEST, f"coalesce({IS_USABLE}, false) AS is_usable"
    )
    with scratch_scope(embeddings.sparkSession) as persist:
        agg_exprs = exprs(
            "first(embedding) AS embedding",
            "count(*) AS copies",
            "min(vec_id) AS first_id",
        )
        deduplicated = rows.filter("is_usable").groupBy("digest").agg(*agg_exprs)
        vectors = materialise(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        links = materialise(_find_links(vectors, hashing, tile_rows))
        components = connected_components(
            links.selectExpr("node AS source", "leader AS target")
        )
        link_counts = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
        )
        members = materialise(
            vectors.join(link_counts, "node", "left")
            .selectExpr(
                "digest",
                "first_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component, node) AS component",
            )
            .filter("n_links > 0")
        )
        num_members = members.count()
        min_ids = members.groupBy("component").agg(F.min("first_id").alias("smallest"))
        clusters = persist(
            lookup_join(members, min_ids, ["component"], num_members).select(
                "digest", "n_links", "smallest"
            )
        )
    cluster_lookup = clusters.withColumn("is_usable", F.lit(True))
    return (
        lookup_join(
            rows.drop("embedding"), cluster_lookup, ["digest", "is_usable"], num_members
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "bigint(coalesce(smallest, vec_id)) AS component_id",
        )
        .selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")
    )


def _find_links(vectors: DataFrame, hashing: LatticeHash, tile_rows: int) -> DataFrame:
    """Return (node, links, leader) rows: a partial count of linked rows and a node in the same component."""
    probes = _candidate_cell_probes(vectors, hashing)
    cores = _find_core_members(
        vectors, _select_pivots(vectors, probes, hashing, tile_rows), hashing
    )
    replicas = _replicate_to_tile_pairs(
        probes.join(cores.select("node", "core"), "node", "left").fillna({"core": 0}),
        tile_rows,
    )
    candidates = replicas.join(
        vectors.select("node", "copies", "embedding"), "node"
    ).repartition(*TILE_PAIR_KEYS)
    verified_links = candidates.sortWithinPartitions(TILE_PAIR_KEYS).mapInArrow(
        partial(_verify_candidates, hashing=hashing),
        "node bigint, links bigint, leader bigint",
    )
    core_stats = cores.groupBy("core").agg(
        *exprs("sum(copies) AS members", "min(node) AS leader")
    )
    core_links = cores.join(F.broadcast(core_stats), "core").selectExpr(
        "node", "members - copies", "leader"
    )
    return verified_links.union(core_links)


def _candidate_cell_probes(vectors: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return the (``node``, ``cell``) probes of cells with multiple probes, including at least one home probe."""
    probe_fn = partial(_probe_cells, hashing=hashing)
    schema = "node bigint, cell bigint, is_home boolean"
    with temporary_copy(
        vectors.select("node", "embedding").mapInArrow(probe_fn, schema)
    ) as probes:
        cells = probes.groupBy("cell").agg(
            F.expr("count(*) > 1 AND any(is_home) AS is_shared")
        )
        shared_cells = materialise(cells.filter("is_shared"))
        return materialise(
            lookup_join(probes, shared_cells, ["cell"], shared_cells.count()).filter(
                "is_shared"
            )
        )


def _replicate_to_tile_pairs(probes: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each probe a ``tile`` and replicate it once per tile in its cell that it must be compared with."""
    tile_counts = probes.groupBy("cell", "core").agg(
        F.expr(f"ceil(count(*) / {tile_rows}) AS tiles")
    )
    # The upper 32 bits of a tile id hold the core id. Tiles in the same core need no comparison.
    tile_ids_expr = "sequence(shiftleft(core, 32), shiftleft(core, 32) + tiles - 1)"
    partners = materialise(
        tile_counts.selectExpr(
            "*",
            f"flatten(collect_list({tile_ids_expr}) OVER (PARTITION BY cell)) AS every_tile",
        )
        .withColumn(
            "partners",
            F.expr("filter(every_tile, t -> core = 0 OR shiftright(t, 32) != core)"),
        )
        .select("cell", "core", "tiles", "partners")
    )
    lookup_size = partners.selectExpr("coalesce(sum(size(partners) + 1), 0)").first()[0]
    return (
        lookup_join(probes, partners, ["cell", "core"], lookup_size)
        .selectExpr(
            "*",
            "shiftleft(core, 32) + pmod(xxhash64(node), tiles) AS tile",
            "explode(partners) AS partner",
        )
        .selectExpr(
            "node",
            "cell",
            "is_home",
            "tile",
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
        )
    )


def _select_pivots(
    vectors: DataFrame, probes: DataFrame, hashing: LatticeHash, tile_rows: int
) -> list[np.ndarray]:
    """Return the normalised centroid of one tile per hot cell, skipping any close to an earlier pivot."""
    tile_counts = probes.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {tile_rows}) AS tiles")
    )
    if not (
        largest_cells := tile_counts.filter("tiles > 1")
        .orderBy(F.desc("tiles"), "cell")
        .take(MAX_PIVOTS)
    ):
        return []
    hot_cells = create_small_df(
        vectors.sparkSession, largest_cells, "cell bigint, tiles bigint"
    )
    sampled_probes = probes.join(F.broadcast(hot_cells), "cell").filter(
        "pmod(xxhash64(node), tiles) = 0"
    )
    centroids = (
        sampled_probes.join(vectors, "node")
        .selectExpr("cell", "tiles", "posexplode(embedding) AS (axis, value)")
        .groupBy("tiles", "cell", "axis")
        .agg(F.avg("value").alias("value"))
        .groupBy("tiles", "cell")
        .agg(F.expr("sort_array(collect_list(struct(axis, value))).value"))
    )
    pivots = []
    for *_, centroid in sorted(centroids.collect(), reverse=True):
        (scaled,), (norm,) = _rescale_rows(np.array([centroid]))
        if not _assign_cores(scaled[None] / norm, pivots, hashing)[0]:
            pivots.append(scaled / norm)
    return pivots


def _find_core_members(
    vectors: DataFrame, pivots: list[np.ndarray], hashing: LatticeHash
) -> DataFrame:
    """Return ``node``, ``copies`` and ``core`` for each node that belongs to a core."""
    schema = "node bigint, copies bigint, core bigint"
    if not pivots:
        return create_small_df(vectors.sparkSession, [], schema)

    def assign_core_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in _unit_vectors(batches):
            core_ids = _assign_cores(unit_vectors, pivots, hashing)
            yield rows.select(["node", "copies"]).append_column(
                "core", core_ids
            ).filter(core_ids > 0)

    return materialise(
        vectors.select("node", "copies", "embedding").mapInArrow(
            assign_core_ids, schema
        )
    )


def _assign_cores(
    unit_vectors: np.ndarray, pivots: list[np.ndarray], hashing: LatticeHash
) -> np.ndarray:
    """Return the 1-based index of the first pivot within half the threshold angle of each vector, or 0.

    The comparison includes a small margin for floating-point error.
    """
    core_ids = np.zeros(len(unit_vectors), dtype=np.int64)
    for core_id, pivot in reversed(list(enumerate(pivots, 1))):
        if len(pivot) == unit_vectors.shape[1]:
            core_ids[
                unit_vectors @ pivot > math.sqrt((1 + hashing.threshold) / 2) + 1e-9
            ] = core_id
    return core_ids


def _rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rows and their norms after exact power-of-two scaling, so squaring cannot overflow or underflow."""
    matrix = np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    dims = pc.list_value_length(batch["embedding"])
    for dim in dims.unique():
        rows = batch.filter(pc.equal(dims, dim))
        yield rows, *_rescale_rows(
            rows["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )


def _unit_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for offset in range(0, len(batch), MAX_BATCH_ROWS):
            for rows, matrix, norms in _group_by_dimension(
                batch[offset : offset + MAX_BATCH_ROWS]
            ):
                yield rows, matrix / norms[:, None]


def _probe_cells(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash
) -> Iterator[pa.RecordBatch]:
    for rows, unit_vectors in _unit_vectors(batches):
        cells = hashing.cells(unit_vectors)
        row_idx, _, probe_idx = np.indices(cells.shape).reshape(3, -1)
        yield pa.record_batch(
            {
                "node": rows["node"].take(row_idx),
                "cell": cells.ravel(),
                "is_home": probe_idx == 0,
            }
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, TILE_PAIR_KEYS, MAX_BATCH_ROWS):
        for rows, matrix, norms in _group_by_dimension(batch):
            nodes, copies, cell = (
                rows[name].to_numpy() for name in ("node", "copies", "cell")
            )
            nodes, first_rows, node_idx = np.unique(
                nodes, return_index=True, return_inverse=True
            )
            cells = hashing.cells(matrix[first_rows] / norms[first_rows, None])
            link_counts = np.zeros(len(nodes), dtype=np.int64)
            roots = np.arange(len(nodes))
            for queries, targets in _close_pairs(
                rows, matrix, norms, hashing.threshold
            ):
                is_first = _is_first_collision(
                    cells,
                    node_idx[queries],
                    node_idx[targets],
                    cell[queries] % hashing.tables,
                )
                queries = queries[is_first]
                targets = targets[is_first]
                np.add.at(link_counts, node_idx[queries], copies[targets])
                np.add.at(link_counts, node_idx[targets], copies[queries])
                roots = local_connected_components(
                    len(nodes), roots[node_idx[queries]], roots[node_idx[targets]]
                )[roots]
            has_links = link_counts > 0
            yield pa.record_batch(
                {
                    "node": nodes[has_links],
                    "links": link_counts[has_links],
                    "leader": nodes[roots[has_links]],
                }
            )


def _close_pairs(
    rows: pa.RecordBatch, matrix: np.ndarray, norms: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, target) row indices with cosine similarity of at least ``threshold``, in query batches.

    A target must be in its home cell and in the other tile of the query's tile pair.
    """
    cell, low_tile, high_tile, tile = (
        rows[name].to_numpy() for name in (*TILE_PAIR_KEYS, "tile")
    )
    starts, ends = run_bounds(cell, low_tile, high_tile)
    is_home = rows["is_home"].to_numpy(zero_copy_only=False)
    for queries in np.array_split(
        np.arange(len(rows)), math.ceil(len(rows) / QUERY_BATCH_ROWS)
    ):
        targets = starts[queries[0]] + np.flatnonzero(
            is_home[starts[queries[0]] : ends[queries[-1]]]
        )
        similarities = (
            matrix[queries]
            @ matrix[targets].T
            / np.outer(norms[queries], norms[targets])
        )
        left, right = np.nonzero(similarities >= threshold)
        left, right = queries[left], targets[right]
        in_paired_tiles = tile[left] + tile[right] == low_tile[left] + high_tile[left]
        is_valid_pair = (
            (starts[left] == starts[right]) & in_paired_tiles & (left != right)
        )
        yield left[is_valid_pair], right[is_valid_pair]


def _is_first_collision(
    cells: np.ndarray, queries: np.ndarray, targets: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Flag each pair's first collision, ordering by hash table and then with the lower node's probe first."""

    def probes_home_cell(
        query_idx: np.ndarray, target_idx: np.ndarray, table: np.ndarray | int
    ) -> np.ndarray:
        return (cells[query_idx, table] == cells[target_idx, table, :1]).any(axis=1)

    is_first = (queries < targets) | ~probes_home_cell(targets, queries, tables)
    pending = np.flatnonzero(is_first)
    for table in range(tables.max(initial=0)):
        pending = pending[tables[pending] > table]
        collided = probes_home_cell(
            queries[pending], targets[pending], table
        ) | probes_home_cell(targets[pending], queries[pending], table)
        is_first[pending[collided]], pending = False, pending[~collided]
    return is_first
