"""Points packed into small dense matrices (blocks) for iterative algorithms.

Each k-means or mixture model iteration is a sum over all points. Each task aggregates its own blocks
with NumPy and the partial sums are merged by tree reduction, so no pass shuffles the points and only a
model-sized vector returns to the driver. Uneven cluster sizes do not cause task skew.

Before a large table is cached, it is shuffled once so that each block has a small bounding box. A block
whose box lies inside one cluster is aggregated as a whole, and the more points there are, the smaller the
share of boxes that cross a cluster boundary.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.clustering.geometry import ClusterSums, cluster_sums, sums_shape
from tripmosaic.clustering.regions import Regions, split_into_compact_blocks
from tripmosaic.columns import FEATURES, require_columns
from tripmosaic.errors import InputError
from tripmosaic.functions.expressions import double
from tripmosaic.functions.vectors import as_block, vector
from tripmosaic.operators.sampling import SEED, draw
from tripmosaic.sources.settings import overridden
from tripmosaic.sources.small import collect_bounded_arrow

# Sized so that a block's distances to ten centres fit in the CPU cache.
BLOCK_POINTS = 5_000

# Number of points a task buffers before splitting them into regions or blocks. Smaller tables are not shuffled.
POINTS_AT_ONCE = 300_000
# Every pass incurs task startup overhead, so a core only gets another task above TASK_POINTS.
LEAST_TASK_POINTS = 100_000
TASK_POINTS = 4_000_000
REGIONS_PER_TASK = 16
# Region boundaries are estimated from a sample. With more tasks than MAX_REGIONS, tasks share a region.
PROBES_PER_REGION, MAX_REGIONS = 100, 4_096

PACKED = "points binary, draws binary"

# Spark limits Arrow batches by row count, but each row here is a whole block, so cap the bytes too.
# Both the JVM and the Python worker hold a batch off-heap.
SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")

# Maximum number of partial sums merged by one task or by the driver.
FAN_IN = 64

# Salt that keeps these random draws independent of any upstream sampling that used the same seed.
OWN_LOTTERY = -1


@dataclass(frozen=True, eq=False)
class Sample:
    """A block of sampled points and their inclusion probabilities."""

    points: np.ndarray
    chances: np.ndarray


def split_into_blocks(points: np.ndarray) -> list[np.ndarray]:
    """Split a matrix with one column per point into contiguous blocks."""
    parts = np.array_split(points, math.ceil(points.shape[1] / BLOCK_POINTS), axis=1)
    return [np.ascontiguousarray(part) for part in parts]


class PointBlocks:
    """A DataFrame's ``features`` packed into blocks with one row per feature and one column per trip.

    When used as a context manager, the blocks are cached. Lineage is preserved, so they are recomputed
    after executor loss. Random draws are deterministic given ``seed`` and the unique ``trip_key``.
    """

    def __init__(
        self, points: DataFrame, features: Sequence[str] = FEATURES, seed: int = SEED
    ):
        require_columns(points, ("trip_key", *features), "Clustering")
        self.spark = points.sparkSession
        self.features = tuple(features)
        self.seed = seed
        self._draw = draw(seed, OWN_LOTTERY)
        self._vectors = points.selectExpr(
            "trip_key", f"{vector([*features, self._draw])} AS vector"
        )
        self._blocks = self._vectors.select("vector").mapInArrow(_pack, PACKED)

    def __enter__(self) -> Self:
        if (row_count := self._vectors.count()) > POINTS_AT_ONCE:
            self._blocks = self._by_region(row_count)
        with overridden(self.spark, *SMALL_BATCHES):
            self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def _by_region(self, rows: int) -> DataFrame:
        """Repartition the points by spatial region and pack nearby points into blocks.

        Adjacent regions go to different tasks, which spreads the work at cluster boundaries evenly.
        """
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(
            cores * math.ceil(rows / cores / TASK_POINTS),
            math.ceil(rows / LEAST_TASK_POINTS),
        )
        target_regions = min(REGIONS_PER_TASK * num_tasks, MAX_REGIONS)
        fraction = min(PROBES_PER_REGION * target_regions / rows, 1)
        sample_df = (
            self._vectors.filter(f"{self._draw} < {double(fraction)}")
            .select("vector")
            .distinct()
        )
        if not len(
            sample_vectors := collect_bounded_arrow(sample_df, "The probes")[
                "vector"
            ].combine_chunks()
        ):
            return self._blocks
        *coordinates, draws = as_block(sample_vectors)
        regions = Regions.fit(
            np.vstack([*coordinates, draws / fraction]),
            math.ceil(len(draws) / target_regions),
        )
        self._tasks, tasks_per_region = num_tasks, math.ceil(num_tasks / regions.count)
        return (
            self._vectors.select("vector")
            .mapInArrow(
                partial(_pack_by_region, regions=regions),
                f"region bigint, draw double, {PACKED}",
            )
            .repartitionById(
                num_tasks,
                F.expr(f"int((region + draw) * {tasks_per_region}) % {num_tasks}"),
            )
            .sortWithinPartitions("region", "draw")
            .drop("draw")
            .mapInArrow(
                partial(_pack_compact_blocks, dimensions=len(self.features)), PACKED
            )
        )

    @property
    def count(self) -> int:
        return int(self._power_sums[0, 0])

    @property
    def variance(self) -> float:
        """The mean of the features' population variances."""
        _, means, mean_squares = self._power_sums / max(self.count, 1)
        return float(np.maximum(mean_squares - means**2, 0).mean())

    @cached_property
    def _power_sums(self) -> np.ndarray:
        shapes = [(len(self.features),)] * 3
        return np.array(
            self.total(lambda block: [(block**p).sum(axis=1) for p in range(3)], shapes)
        )

    @cached_property
    def _tasks(self) -> int:
        return self._blocks.select("points").rdd.getNumPartitions()

    def total(
        self,
        stats_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
        shapes: Sequence[tuple],
    ) -> list[np.ndarray]:
        """Apply ``stats_fn`` to each block and sum the resulting arrays, of the given ``shapes``, in one pass."""
        if not shapes:
            return []
        sizes = [math.prod(shape) for shape in shapes]

        def add_block_stats(acc: np.ndarray, block: np.ndarray) -> np.ndarray:
            return acc + np.concatenate(list(stats_fn(block)), axis=None)

        flat_totals = self._reduce(
            add_block_stats, np.add, np.zeros(sum(sizes)), with_draws=False
        )
        if not np.isfinite(flat_totals).all():
            raise InputError(
                "Clustering needs features without missing or infinite values"
            )
        parts = np.split(flat_totals, np.cumsum(sizes)[:-1])
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]

    def lowest(
        self, score_fn: Callable[..., Iterable], num_rankings: int, winners: int
    ) -> list[np.ndarray]:
        """Return up to ``winners`` points (as rows) with the lowest finite scores per ranking, in one pass.

        ``score_fn(block, draws, cutoffs)`` returns one row of scores per ranking. A score above the ranking's
        cutoff cannot enter the top k and may be returned as infinity. Ties go to the lower random draw.
        """

        def merge_top_k(entries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            entries = np.concatenate([entries, candidates], axis=-2)
            order = np.lexsort((entries[..., 1], entries[..., 0]))
            return np.take_along_axis(entries, order[..., :winners, None], axis=-2)

        def update_top_k(
            top_k: np.ndarray, block: np.ndarray, draws: np.ndarray
        ) -> np.ndarray:
            updated, cutoffs = top_k.copy(), top_k[:, -1, 0]
            for entries, scores, cutoff in zip(
                updated, score_fn(block, draws, cutoffs), cutoffs, strict=True
            ):
                indices = np.flatnonzero(
                    scores <= cutoff if cutoff < np.inf else scores < cutoff
                )
                if len(indices) > winners:
                    indices = indices[
                        scores[indices]
                        <= np.partition(scores[indices], winners - 1)[winners - 1]
                    ]
                if len(indices):
                    entries[:] = merge_top_k(
                        entries,
                        np.vstack(
                            [scores[indices], draws[indices], block[:, indices]]
                        ).T,
                    )
            return updated

        initial = np.full((num_rankings, winners, 2 + len(self.features)), np.inf)
        return [
            entries[entries[:, 0] < np.inf, 2:]
            for entries in self._reduce(update_top_k, merge_top_k, initial)
        ]

    def sample(self, size: int) -> np.ndarray:
        """Return a deterministic uniform sample of ``size`` points, or all points if there are fewer."""
        return self.lowest(lambda block, draws, cutoffs: draws[None], 1, size)[0].T

    def samples(
        self,
        chances: Callable[[np.ndarray], np.ndarray],
        num_samples: int,
        upper_bound_fn: Callable[[np.ndarray], float] = lambda block: 1,
    ) -> list[Sample]:
        """Draw ``num_samples`` deterministic samples in one pass.

        ``chances`` returns each point's inclusion probability, with one row per sample. The probabilities
        must sum to a fixed size over all points, because samples are collected to the driver under a size limit.
        ``upper_bound_fn`` bounds the probabilities in a block, so points with a higher draw are not evaluated.
        """
        dimensions = len(self.features)
        column_names = [
            "sample_no",
            "draw",
            "chance",
            *(f"x{axis}" for axis in range(dimensions)),
        ]

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for points_buffer, draws_buffer in _rows(batch):
                    block = _decode(points_buffer, dimensions)
                    draws = np.frombuffer(draws_buffer)
                    if not len(
                        candidates := np.flatnonzero(draws < upper_bound_fn(block))
                    ):
                        continue
                    block = block[:, candidates]
                    draws = draws[candidates]
                    probs = np.minimum(chances(block), 1)
                    row, column = np.nonzero(draws < probs)
                    yield pa.record_batch(
                        [row, draws[column], probs[row, column], *block[:, column]],
                        column_names,
                    )

        schema = "sample_no bigint, " + ", ".join(
            f"{name} double" for name in column_names[1:]
        )
        with overridden(self.spark, *SMALL_BATCHES):
            sampled = collect_bounded_arrow(
                self._blocks.mapInArrow(sample_partition, schema), "A sample"
            ).sort_by("draw")
        matrix = np.array([column.to_numpy() for column in sampled.columns])
        parts = (
            np.ascontiguousarray(matrix[:, matrix[0] == i]) for i in range(num_samples)
        )
        return [Sample(points=part[3:], chances=part[2]) for part in parts]

    def _reduce(
        self,
        fold_fn: Callable,
        combine: Callable,
        start: np.ndarray,
        with_draws: bool = True,
    ) -> np.ndarray:
        """Fold each partition's blocks and draws with ``fold_fn``, then tree-reduce the results with ``combine``."""
        dimensions = len(self.features)
        num_tasks = self._tasks

        def fold_block(
            acc: np.ndarray, points: pa.Buffer, *draws: pa.Buffer
        ) -> np.ndarray:
            return fold_fn(acc, _decode(points, dimensions), *map(np.frombuffer, draws))

        def merge_partial(acc: np.ndarray, buffer: pa.Buffer) -> np.ndarray:
            return combine(acc, np.frombuffer(buffer).reshape(start.shape))

        input_df = self._blocks if with_draws else self._blocks.select("points")
        partials_df = _reduce_per_task(input_df, fold_block, start)
        while num_tasks > FAN_IN:
            num_tasks = math.ceil(num_tasks / FAN_IN)
            partials_df = _reduce_per_task(
                partials_df.repartition(num_tasks), merge_partial, start
            )
        with overridden(self.spark, *SMALL_BATCHES):
            partial_rows = partials_df.collect()
        return reduce(merge_partial, (row[0] for row in partial_rows), start)


def measure(points: PointBlocks, models: Sequence[np.ndarray]) -> list[ClusterSums]:
    """Assign points to their nearest centre under each model and return per-cluster sums, in one pass."""
    models = list(models)
    totals = points.total(
        lambda block: cluster_sums(block, models), [sums_shape(m) for m in models]
    )
    return [
        ClusterSums(centres, sums) for centres, sums in zip(models, totals, strict=True)
    ]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.record_batch(_serialize_blocks(split_into_blocks(as_block(batch[0]))))


def _pack_by_region(
    batches: Iterator[pa.RecordBatch], regions: Regions
) -> Iterator[pa.RecordBatch]:
    """Pack points into single-region chunks, keyed by their first draw so shuffle placement is deterministic."""
    for points in _concat_chunks(as_block(batch[0]) for batch in filter(len, batches)):
        region_ids, chunks = zip(*regions.split(points), strict=True)
        yield pa.record_batch(
            {
                "region": region_ids,
                "draw": [c[-1, 0] for c in chunks],
                **_serialize_blocks(chunks),
            }
        )


def _pack_compact_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (region, np.vstack([_decode(points, dimensions), np.frombuffer(draws)]))
        for batch in batches
        for region, (points, draws) in zip(
            batch[0].to_pylist(), _rows(batch.select([1, 2])), strict=True
        )
    )
    for _, region_chunks in groupby(chunks, itemgetter(0)):
        for points in _concat_chunks(chunk for _, chunk in region_chunks):
            for block in split_into_compact_blocks(points, BLOCK_POINTS):
                yield pa.record_batch(_serialize_blocks([block]))


def _concat_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks column-wise, flushing whenever the buffer exceeds ``POINTS_AT_ONCE`` points."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + chunk.shape[1]) > POINTS_AT_ONCE:
            points, buffer, size = np.hstack(buffer), [], 0
            yield points
    if buffer:
        yield np.hstack(buffer)


def _serialize_blocks(blocks: Sequence[np.ndarray]) -> dict[str, list[bytes]]:
    return {
        "points": [_encode(block[:-1]) for block in blocks],
        "draws": [block[-1].tobytes() for block in blocks],
    }


def _encode(block: np.ndarray) -> bytes:
    """Serialise a block as its float64 rows, then its 0/1 rows as uint8, then a mask marking the 0/1 rows."""
    is_flag = ((block == 0) | (block == 1)).all(axis=1)
    return (
        block[~is_flag].tobytes()
        + block[is_flag].astype(np.uint8).tobytes()
        + is_flag.tobytes()
    )


def _decode(buffer: pa.Buffer, dimensions: int) -> np.ndarray:
    is_flag = np.frombuffer(buffer, bool, offset=len(buffer) - dimensions)
    num_flags = np.count_nonzero(is_flag)
    num_doubles = np.count_nonzero(~is_flag)
    size = (len(buffer) - dimensions) // (8 * num_doubles + num_flags)
    block = np.empty((dimensions, size))
    block[~is_flag] = np.frombuffer(buffer, float, num_doubles * size).reshape(
        num_doubles, size
    )
    block[is_flag] = np.frombuffer(
        buffer, np.uint8, num_flags * size, 8 * num_doubles * size
    ).reshape(num_flags, size)
    return block


def _rows(batch: pa.RecordBatch) -> Iterator[list[pa.Buffer]]:
    return (
        [cell.as_buffer() for cell in row] for row in zip(*batch.columns, strict=True)
    )


def _reduce_per_task(
    packed_df: DataFrame, fold_fn: Callable, start: np.ndarray
) -> DataFrame:
    """Fold each partition's packed arrays with ``fold_fn``, returning one row per partition."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _rows(batch))
        total = reduce(lambda acc, row: fold_fn(acc, *row), rows, start)
        yield pa.record_batch({"total": [total.tobytes()]})

    return packed_df.mapInArrow(fold_partition, "total binary")
