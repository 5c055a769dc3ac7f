"""Split texts into overlapping segments so that identical windows can be routed to the same shard.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings. It depends only
on the window's bytes, not on its position. A segment is a run of consecutive windows with the same anchor.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tripmosaic.llm.batches import split_by_bytes, expand_ranges, run_starts

SEGMENT_SCHEMA = (
    "key binary, copies bigint, start bigint, size bigint, anchor bigint, digest binary, "
    "recurs boolean, salt bigint"
)
CHUNK_BYTES = 2**24
BLOCK_BYTES = 2**16
POSITION_MASK = np.uint64(2**24 - 1)
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cut_into_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield segment metadata for each (key, copies, data) row. Every window is in exactly one segment.

    A segment is shorter than two windows. ``recurs`` is true if its anchor already occurs more than once
    within the current chunk of texts. Only the first segment per anchor in a chunk has ``salt`` 0, and
    only that segment needs to be compared with other chunks.
    """
    for chunk in split_by_bytes(batches, "data", CHUNK_BYTES):
        if segment_batches := [
            _build_segment_batch(chunk, blocks, window, anchor)
            for blocks in _blocks(chunk["data"], window)
        ]:
            segments = pa.concat_batches(segment_batches)
            _, first_rows, group_ids = np.unique(
                segments["anchor"].to_numpy(), return_index=True, return_inverse=True
            )
            recurs = (
                np.bincount(group_ids, segments["occurrences"].to_numpy())[group_ids]
                > 1
            )
            salts = np.arange(len(segments)) - first_rows[group_ids]
            yield segments.drop_columns("occurrences").append_column(
                "recurs", recurs
            ).append_column("salt", salts)


def _build_segment_batch(
    chunk: pa.RecordBatch, blocks: list[tuple], window: int, anchor: int
) -> pa.RecordBatch:
    rows, offsets, buffers = zip(*blocks, strict=True)
    data = b"".join(buffers)
    bounds = np.cumsum([0, *map(len, buffers)])
    block_ids, starts, sizes, anchors, anchor_repeats = _split_segments(
        data, bounds, window, anchor
    )
    spans = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    keys, copies = (
        chunk.select(["key", "copies"]).take(np.array(rows)[block_ids]).columns
    )
    return pa.record_batch(
        {
            "key": keys,
            "copies": copies,
            "start": starts - bounds[block_ids] + np.array(offsets)[block_ids],
            "size": sizes,
            "anchor": anchors.view(np.int64),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(data[start:end]) for start, end in spans],
                pa.binary(),
            ),
            "occurrences": copies.to_numpy() + anchor_repeats,
        }
    )


def _blocks(texts: pa.Array, window: int) -> Iterator[list[tuple[int, int, pa.Buffer]]]:
    """Yield lists of (row, offset, bytes) blocks that fit in the CPU cache. Blocks of a long text overlap."""
    blocks, size = [], 0
    for row, text in enumerate(texts):
        data = text.as_buffer()
        for offset in range(0, len(data) - window + 1, BLOCK_BYTES):
            blocks.append(
                (row, offset, data[offset : offset + BLOCK_BYTES + window - 1])
            )
            size += len(blocks[-1][2])
            if size >= BLOCK_BYTES:
                yield blocks
                blocks, size = [], 0
    if blocks:
        yield blocks


def _split_segments(
    data: bytes, bounds: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's block index, start, size and anchor, and whether the anchor repeats within it."""
    hashes = _substring_hashes(data, anchor)
    hashes_per_window = window - anchor + 1
    minimizers = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, hashes_per_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    change_points = run_starts(minimizers)
    stops = bounds[1:] - window + 1
    splits = np.unique(
        np.concatenate(
            [
                change_points[
                    run_starts(hashes[minimizers[change_points] & POSITION_MASK])
                ],
                bounds,
                stops,
            ]
        )
    )
    block_ids = np.searchsorted(bounds, splits[:-1], side="right") - 1
    window_counts = np.where(splits[:-1] < stops[block_ids], np.diff(splits), 0)
    run_ids, index_in_run = expand_ranges(
        np.zeros_like(window_counts), -(-window_counts // hashes_per_window)
    )
    starts = splits[run_ids] + index_in_run * hashes_per_window
    last_starts = np.minimum(starts + hashes_per_window, splits[run_ids + 1]) - 1
    anchors = hashes[minimizers[starts] & POSITION_MASK]
    return (
        block_ids[run_ids],
        starts,
        last_starts + window - starts,
        anchors,
        minimizers[starts] != minimizers[last_starts],
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
        * ODD_MULTIPLIER
    )
    for step in _doubling_steps(width, length):
        hashes ^= hashes >> 32
        hashes = hashes[:-step] * ODD_MULTIPLIER + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step
