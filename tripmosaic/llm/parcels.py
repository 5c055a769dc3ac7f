"""Shuffle integer columns as packed arrays, avoiding the overhead of one Spark row per element.

A message is a single row of arrays addressed to one ``shard``. Its ``kind`` identifies the payload and is
the sort key for messages within the shard.
"""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "shard int, kind int, arrays array<binary>"
MESSAGE_ARROW_TYPE = pa.struct(
    {"shard": pa.int32(), "kind": pa.int32(), "arrays": pa.list_(pa.binary())}
)
# Integers are serialised as the narrowest of these types that fits, falling back to int64.
INT_TYPE_LIMITS = {"b": 2**7, "h": 2**15, "i": 2**31}

Columns = Sequence[np.ndarray]
# A shard's message payloads, grouped by kind in ascending order.
ShardMessages = Iterator[tuple[int, Iterator[Columns]]]
ShardHandler = Callable[[int, ShardMessages], Iterator[pa.RecordBatch]]


def per_shard(
    messages: DataFrame,
    num_partitions: int,
    handler: ShardHandler,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Repartition messages by shard and call ``handler`` with each shard's ID and message stream."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_gc()
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            by_kind = groupby(shard_rows, itemgetter("kind"))
            yield from handler(
                shard,
                (
                    (kind, map(_unpack_message, kind_rows))
                    for kind, kind_rows in by_kind
                ),
            )

    shuffled = messages.repartitionById(
        num_partitions, F.expr(f"shard % {num_partitions}")
    )
    return shuffled.sortWithinPartitions("shard", "kind").mapInArrow(
        process_partition, schema
    )


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard ID with the indices where it occurs, in ascending order."""
    shard_ids = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    index_groups = np.split(
        shard_ids.argsort(kind="stable"), np.bincount(shards).cumsum()[:-1]
    )
    return (
        (shard, indices) for shard, indices in enumerate(index_groups) if len(indices)
    )


def pack_messages(kind: int, payloads: Iterable[tuple[int, Columns]]) -> pa.RecordBatch:
    """Build a record batch with one message per (shard, arrays) pair."""
    rows = [
        (shard, kind, list(map(_encode_array, arrays))) for shard, arrays in payloads
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, MESSAGE_ARROW_TYPE))


def partition_columns(
    kind: int, shards: np.ndarray, columns: Columns
) -> pa.RecordBatch:
    """Partition the columns into one message per shard, preserving element order."""
    return pack_messages(
        kind,
        (
            (shard, [column[indices] for column in columns])
            for shard, indices in group_by_shard(shards)
        ),
    )


def concat_columns(chunks: Iterable[Columns]) -> list[np.ndarray]:
    """Concatenate each column across all chunks."""
    return [np.concatenate(arrays) for arrays in zip(*chunks, strict=True)]


def rebatch_columns(
    chunks: Iterable[Columns], target_size: int
) -> Iterator[list[np.ndarray]]:
    """Merge chunks until a column reaches ``target_size``, so messages stay large even with many shards."""
    chunks = iter(chunks)
    for first in chunks:
        buffer, size = [first], max(map(len, first))
        while size < target_size and (chunk := next(chunks, None)) is not None:
            buffer.append(chunk)
            size += max(map(len, chunk))
        yield concat_columns(buffer)


@cache
def _freeze_gc() -> None:
    """Freeze live objects once per worker, so the GC pass after each task does not rescan all of pandas."""
    gc.collect()
    gc.freeze()


def _encode_array(numbers: np.ndarray) -> bytes:
    """Serialise integers in the narrowest dtype that fits, followed by its one-byte type code."""
    magnitude = max(~numbers.min(initial=0), numbers.max(initial=0))
    type_code = next(
        (code for code, limit in INT_TYPE_LIMITS.items() if magnitude < limit), "q"
    )
    return numbers.astype(type_code, copy=False).tobytes() + type_code.encode()


def _unpack_message(parcel: dict) -> list[np.ndarray]:
    arrays = (
        np.frombuffer(memoryview(packed)[:-1], chr(packed[-1]))
        for packed in parcel["arrays"]
    )
    return [array.astype(np.int64, copy=False) for array in arrays]
