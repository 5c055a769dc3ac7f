from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import reachable_nodes, read_rows, with_conflicting_columns
from tripmosaic.llm import queries
from tripmosaic.llm.embedding_dedup import near_duplicate_vectors
from tripmosaic.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, nearest_e8
from tripmosaic.sources.small import create_small_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>").coalesce(
            2
        )
    )


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def expected_rows(ids: list[int], adjacency: np.ndarray) -> list[tuple]:
    np.fill_diagonal(adjacency, False)
    components = reachable_nodes(
        ids, ((ids[left], ids[right]) for left, right in np.argwhere(adjacency))
    )
    return sorted(
        (vec_id, degree, min(components[vec_id]), vec_id == min(components[vec_id]))
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(scale=3, size=(2_000, 8))
    nearest = nearest_e8(points)
    assert len(NEIGHBOUR_OFFSETS) == 240 and not (nearest.sum(axis=1) % 2).any()
    assert {tuple(set(row)) for row in nearest % 1} == {(0,), (0.5,)}
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T).max() <= 1


@pytest.mark.parametrize("dimensions", [8, 64, 384])
def test_multi_probe_raises_recall_at_threshold_above_90_percent(dimensions):
    rng = np.random.default_rng(1)
    vectors = normalize(rng.normal(size=(1_000, dimensions)))
    left, right = (
        LatticeHash().cells(side)
        for side in (vectors, rotate_to_cosine(vectors, 0.95, rng))
    )
    assert ((left == right[..., :1]) | (right == left[..., :1])).any(
        axis=(1, 2)
    ).mean() >= 0.94
    assert (left[..., 0] == right[..., 0]).any(axis=1).mean() < 0.8


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = normalize(rng.normal(size=(600, 64)))
    matrix = np.vstack(
        [
            vectors,
            rotate_to_cosine(vectors[:300], 0.950001, rng),
            rotate_to_cosine(vectors[300:], 0.949999, rng),
        ]
    )
    rows = sorted(
        near_duplicate_vectors(embeddings(spark, enumerate(matrix.tolist()))).collect()
    )
    degrees = np.array([row.n_links for row in rows])
    true_degrees = (matrix @ matrix.T >= 0.95).sum(axis=1) - 1
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.94 * true_degrees.sum() > 0


@pytest.mark.parametrize("tile_rows", [512, 16])
def test_dense_cells_count_each_pair_once(spark, tile_rows):
    rng = np.random.default_rng(3)
    centre = normalize(rng.normal(size=(1, 32)))
    clusters = [
        rotate_to_cosine(np.repeat(centre, size, axis=0), cosine, rng)
        for size, cosine in [(150, 0.998), (40, 0.986)]
    ]
    matrix = np.vstack(
        [
            *clusters,
            clusters[0][:5],
            clusters[1][:5],
            normalize(rng.normal(size=(50, 32))),
        ]
    )
    result = near_duplicate_vectors(
        embeddings(spark, enumerate(matrix.tolist())), LatticeHash(tables=60), tile_rows
    )
    assert sorted(result.collect()) == expected_rows(
        list(range(len(matrix))), matrix @ matrix.T >= 0.95
    )


def test_sample_embeddings_match_brute_force(spark, data_dir):
    ids, vectors = zip(
        *read_rows(data_dir, "embeddings", "vec_id", "embedding"), strict=True
    )
    matrix = normalize(np.array(vectors))
    assert sorted(queries.embedding_groups(spark, data_dir).collect()) == expected_rows(
        ids, matrix @ matrix.T >= 0.95
    )


def test_edge_case_rows(spark, either_join):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    chain_rows = [(30 + n, [np.cos(0.2 * n), np.sin(0.2 * n), 0.0]) for n in range(4)]
    scaled_rows = [
        (21, [3e200, 4e200]),
        (20, [3e-200, 4e-200]),
        (22, [3.0, 4.0]),
        (22, [3.0, 4.0]),
        (None, [3.0, 4.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *chain_rows,
        *scaled_rows,
        (23, [-3.0, -4.0]),
        (None, None),
    ]
    assert Counter(
        near_duplicate_vectors(embeddings(spark, rows)).collect()
    ) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 23)]
        + [
            (30, 1, 30, True),
            (31, 2, 30, False),
            (32, 2, 30, False),
            (33, 1, 30, False),
        ]
        + [(vec_id, 4, 20, vec_id == 20) for vec_id, _ in scaled_rows]
        + [(None, 0, None, False)]
    )


def test_empty_table(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
