"""Exact substring deduplication: remove long byte sequences that occur more than once in the corpus.

An index of the whole corpus would not fit on one machine, so the corpus is sharded by content. Texts are
split into chunks by anchor; equal windows have equal anchors, so a chunk with a unique anchor needs no index.
The remaining chunks are deduplicated and partitioned by anchor. Each shard builds a run-length index,
streams its matching statistics and flags the long matches. If an anchor has too many distinct chunks for
one shard, they are split again with longer anchors, up to the window length, so the result is always exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.expressions import exprs
from tripmosaic.llm.anchors import SEGMENT_SCHEMA, cut_into_pieces
from tripmosaic.llm.batches import split_by_bytes, rebatch_by_group
from tripmosaic.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from tripmosaic.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    salted_lookup_join,
)
from tripmosaic.sources.scratch import materialise, scratch_scope

WINDOW = 200
# Anchor lengths as fractions of the window. Short anchors yield fewer chunks; long ones are more selective.
ANCHOR_SHARES = (0.32, 0.68, 0.92, 1.0)
MAX_BATCH_BYTES = 2**22


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW, shard_symbols: int = MAX_SYMBOLS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes for every row.

    A UTF-8 byte is removed if it lies in a substring of ``window`` bytes that also occurs at another position,
    in the same text or another. All occurrences are removed. Spans are maximal and may split a character.
    Null text is treated as empty, duplicate rows count as separate documents, and other columns are ignored.
    """
    max_group_size = shard_symbols // (4 * window)
    if window < 1 or max_group_size < 2:
        raise ValueError("The window must be positive and at most an eighth of a shard")
    texts_df = docs.selectExpr(
        "doc_id",
        "unhex(md5(concat_ws(' ', doc_id, xxhash64(text)))) AS key",
        "1L AS copies",
        "binary(coalesce(text, '')) AS data",
    )
    anchor_lengths = sorted(
        {max(1, round(fraction * window)) for fraction in ANCHOR_SHARES}
    )
    with scratch_scope(docs.sparkSession) as materialise_result:
        spans_df = materialise_result(
            _merged(
                _find_duplicate_ranges(
                    texts_df.drop("doc_id"), window, anchor_lengths, max_group_size
                )
            )
        )
    span_count = spans_df.selectExpr("coalesce(sum(size(spans)), 0)").first()[0]
    annotated_df = lookup_join(
        texts_df, spans_df, ["key"], span_count, salt_by="key"
    ).selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        "data AS kept",
    )
    return annotated_df.mapInArrow(_remove_spans, annotated_df.schema.toNullable())


def _find_duplicate_ranges(
    texts_df: DataFrame, window: int, anchor_lengths: Sequence[int], max_group_size: int
) -> DataFrame:
    """Return (key, start, end) byte ranges covering all duplicate windows in the (key, copies, data) rows."""
    candidates_df = _find_candidate_chunks(texts_df, window, anchor_lengths[0])
    agg_exprs = exprs(
        "least(sum(copies), 2) AS copies",
        "min(struct(key, start, size, anchor)) AS place",
    )
    distinct_df = materialise(
        candidates_df.groupBy("digest")
        .agg(*agg_exprs)
        .select("digest", "copies", "place.*")
    )
    chunks_df = _attach_chunk_bytes(distinct_df, texts_df)
    oversized_df = materialise(
        distinct_df.groupBy("anchor").count().filter(f"count > {max_group_size}")
    )
    if anchor_lengths[1:] and (oversized_count := oversized_df.count()):
        chunks_df = materialise(
            lookup_join(
                chunks_df, oversized_df, ["anchor"], oversized_count, salt_by="key"
            )
        )
        to_split_df = chunks_df.filter("count IS NOT NULL").select(
            "key", "copies", "data"
        )
        matches_df = _find_matches_with_index(
            chunks_df.filter("count IS NULL").drop("count"), window, max_group_size
        )
        matches_df = matches_df.union(
            _find_duplicate_ranges(
                materialise(to_split_df), window, anchor_lengths[1:], max_group_size
            )
        )
    else:
        matches_df = _find_matches_with_index(chunks_df, window, max_group_size)

    chunk_matches_df = matches_df.groupBy(F.col("key").alias("digest")).agg(
        F.expr("collect_list(struct(start, end)) AS found")
    )
    offsets_df = candidates_df.selectExpr("digest", "key", "start AS offset")
    return (
        salted_lookup_join(offsets_df, materialise(chunk_matches_df), ["digest"])
        .selectExpr("key", "offset", "inline(found)")
        .selectExpr("key", "offset + start AS start", "offset + end AS end")
    )


def _find_candidate_chunks(texts_df: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return the metadata, without the bytes, of chunks whose anchor occurs more than once."""
    split_into_chunks = partial(cut_into_pieces, window=window, anchor=anchor)
    is_candidate = F.expr("recurs OR count(*) OVER (PARTITION BY anchor, salt) > 1")
    # Sort so that a retried task produces the same chunks and salts.
    chunks_df = texts_df.sortWithinPartitions("key").mapInArrow(
        split_into_chunks, SEGMENT_SCHEMA
    )
    flagged_df = chunks_df.withColumn("is_suspect", is_candidate)
    return materialise(
        flagged_df.filter("is_suspect").drop("is_suspect", "recurs", "salt")
    )


def _attach_chunk_bytes(distinct_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return the distinct chunks as standalone texts keyed by digest, reading each from one occurrence."""
    chunks_by_text_df = distinct_df.groupBy("key").agg(
        F.expr("collect_list(struct(digest, copies, anchor, start, size)) AS wanted")
    )
    keys_df = materialise(distinct_df.select("key").distinct())
    source_texts_df = prefilter_by_keys(
        texts_df.drop("copies"), keys_df, ["key"], keys_df.count()
    ).join(chunks_by_text_df.hint("merge"), "key")
    return source_texts_df.mapInArrow(
        _slice_chunks, "key binary, copies bigint, anchor bigint, data binary"
    )


def _find_matches_with_index(
    chunks_df: DataFrame, window: int, max_group_size: int
) -> DataFrame:
    shards_df = (
        chunks_df.repartition("anchor")
        .dropDuplicates(["anchor", "key"])
        .sortWithinPartitions("anchor")
    )
    mark_matches = partial(
        _mark_long_matches, window=window, shard_rows=max(1, max_group_size // 4)
    )
    return shards_df.mapInArrow(mark_matches, "key binary, start bigint, end bigint")


def _merged(matches_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into maximal ``spans``.

    The ranges cover different windows, so sorting by start also sorts by end.
    """
    starts_expr = "filter(ranges, (r, i) -> i = 0 OR r.start > ranges[i - 1].end).start"
    ends_expr = "filter(ranges, (r, i) -> i = size(ranges) - 1 OR r.end < ranges[i + 1].start).end"
    return (
        matches_df.groupBy("key")
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS ranges"))
        .selectExpr(
            "key",
            f"zip_with({starts_expr}, {ends_expr}, (s, e) -> named_struct('start', s, 'end', e)) AS spans",
        )
    )


def _slice_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen_keys = set()
    for batch in split_by_bytes(batches, "data", MAX_BATCH_BYTES):
        new_rows_by_key = {
            key: row
            for row, key in enumerate(batch["key"].to_pylist())
            if key not in seen_keys
        }
        seen_keys.update(new_rows_by_key)
        batch = batch.take(pa.array(new_rows_by_key.values(), pa.int64()))
        texts, row_indices = batch["data"].to_pylist(), pc.list_parent_indices(
            batch["wanted"]
        )
        *metadata_columns, starts, sizes = batch["wanted"].flatten().flatten()
        locations = zip(
            *(column.to_numpy().tolist() for column in (row_indices, starts, sizes)),
            strict=True,
        )
        data = pa.array(
            [texts[row][start : start + size] for row, start, size in locations],
            pa.binary(),
        )
        yield pa.record_batch(
            [*metadata_columns, data], ["key", "copies", "anchor", "data"]
        )


def _mark_long_matches(
    batches: Iterator[pa.RecordBatch], window: int, shard_rows: int
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_group(batches, ["anchor"], shard_rows):
        lengths = pc.binary_length(shard["data"]).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(shard["data"].to_pylist()), np.uint8)
        is_duplicate = np.zeros((len(shard), lengths.max()), dtype=bool)
        index = RunLengthIndex(data, lengths, shard["copies"].to_numpy())
        for chunk_indices, offsets, match_lengths in index.matching_statistics():
            is_duplicate[chunk_indices, offsets] = match_lengths >= window
        chunk_indices, boundaries = np.nonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        )
        columns = [
            shard["key"].take(chunk_indices[::2]),
            boundaries[::2].copy(),
            boundaries[1::2] + window - 1,
        ]
        yield pa.record_batch(columns, ["key", "start", "end"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches, "kept", MAX_BATCH_BYTES):
        cleaned_texts = []
        for data, spans in zip(
            batch["kept"].to_pylist(), batch["spans"].to_pylist(), strict=True
        ):
            boundaries = [
                0,
                *(offset for span in spans for offset in (span["start"], span["end"])),
                len(data),
            ]
            cleaned_texts.append(
                b"".join(
                    data[start:end]
                    for start, end in zip(
                        boundaries[::2], boundaries[1::2], strict=True
                    )
                )
            )
        yield batch.set_column(
            batch.num_columns - 1, "kept", pa.array(cleaned_texts, batch["kept"].type)
        )
