"""Tests for how point blocks are stored and transferred to Python workers."""

import numpy as np
import pyarrow as pa
import pytest

from tests.samples import make_blobs
from tripmosaic.clustering import blocks
from tripmosaic.clustering.regions import Regions


@pytest.mark.parametrize("flags", [[], [1, 4, 5], list(range(7))])
def test_encoding_uses_one_byte_per_flag_and_round_trips(flags):
    block = make_blobs(1_001).T
    block[flags] = block[flags] > 0
    encoded = blocks._encode(block)
    assert len(encoded) == 7 + 1_001 * (len(flags) + 8 * (7 - len(flags)))
    assert (blocks._decode(pa.py_buffer(encoded), 7) == block).all()


def test_large_partition_is_sent_to_python_in_small_batches(spark, monkeypatch):
    original_rows = blocks._rows

    def rows_with_size_limit(batch):
        if batch.nbytes > 2**21:
            raise MemoryError(f"A batch has {batch.nbytes} bytes")
        return original_rows(batch)

    monkeypatch.setattr(blocks, "_rows", rows_with_size_limit)
    df = spark.range(0, 400_000, 1, 1).selectExpr(
        "id AS trip_key", "id / 3 AS x", "id / 7 AS y"
    )
    with blocks.PointBlocks(df, ("x", "y")) as points:
        assert points.count == 400_000


def test_large_table_is_cached_in_compact_blocks_without_losing_points(spark):
    columns = (
        "id AS trip_key",
        "id * 7919 % 400000 / 40000 AS x",
        "int(id % 20 = 0) AS flag",
    )
    df = spark.range(0, 400_000, 1, 3).selectExpr(*columns)
    centres = np.array([[1.0, 0], [6, 1]])
    (expected,) = blocks.measure(blocks.PointBlocks(df, ("x", "flag")), [centres])
    with blocks.PointBlocks(df, ("x", "flag")) as points:
        (actual,) = blocks.measure(points, [centres])
        (mean_extents,) = points.total(
            lambda block: [np.ptp(block, axis=1) * block.shape[1] / 400_000], [(2,)]
        )
        assert (
            points.sample(50) == blocks.PointBlocks(df, ("x", "flag")).sample(50)
        ).all()
    assert actual.sizes.tolist() == expected.sizes.tolist()
    np.testing.assert_allclose(actual.sums, expected.sums, rtol=1e-12)
    assert (mean_extents < [1, 0.1]).all()


def test_duplicate_points_are_distributed_across_regions():
    points = np.vstack(
        [np.full((2, 50_000), 3.0), np.random.default_rng(0).random(50_000)]
    )
    sizes = [
        region_points.shape[1]
        for _, region_points in Regions.fit(points[:, :1_000], 100).split(points)
    ]
    assert sum(sizes) == 50_000 and max(sizes) < 7_500
