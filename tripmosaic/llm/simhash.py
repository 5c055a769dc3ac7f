"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. If the bits are split into
``radius + 1`` bands, two fingerprints within the radius match on at least one band; only those candidates
are compared, using bit-sliced counters. Oversized buckets are split again on their remaining bits,
without losing any matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.clustering.components import (
    connected_components,
    local_connected_components,
)
from tripmosaic.functions.expressions import exprs
from tripmosaic.llm.batches import run_bounds, small_arrow_batches, rebatch_by_group
from tripmosaic.llm.bit_planes import BitPlanes, unpack_bits
from tripmosaic.llm.corpus import DOCUMENT_KEY, TEXT_OR_EMPTY, pack_row, drop_rejected
from tripmosaic.operators.joins import broadcast_if_small, lookup_join
from tripmosaic.sources.scratch import materialise, scratch_scope

FINGERPRINT_BITS = 64
SEED = 42
SHINGLES_PER_CHUNK = 65_535
MAX_BUCKET_SIZE = 4_096
QUERIES_PER_CHUNK = 1_024


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``document`` with its SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lower-cased and
    repeated shingles count each time. A text with fewer than ``shingle_words`` words is a single shingle;
    a null text, or one without words, has the fingerprint 0.
    """
    texts_df = docs.selectExpr(DOCUMENT_KEY, TEXT_OR_EMPTY)
    schema = f"{texts_df.select('document').schema.toDDL()}, fingerprint bigint"
    return texts_df.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), schema
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``document``, ``fingerprint`` and ``keeper`` (the group's canonical document) for every row.

    A group is a connected component of fingerprints within Hamming distance ``radius``. Its canonical
    document has the smallest ``doc_id``, nulls last. Duplicate rows are preserved. Other columns are ignored.
    """
    with small_arrow_batches(docs.sparkSession):
        fingerprints_df = materialise(fingerprints(docs, shingle_words))
    with scratch_scope(docs.sparkSession) as materialise_result:
        canonical_expr = "min_by(document, struct(document.doc_id IS NULL, document))"
        distinct_df = materialise(
            fingerprints_df.groupBy("fingerprint").agg(
                *exprs(f"{canonical_expr} AS document", "count(*) AS n")
            )
        )
        # Materialise the edges first: two Python steps in one task would double the Python workers per executor.
        components_df = connected_components(
            materialise(find_hamming_edges(distinct_df, radius, bucket_limit))
        )
        membership_df = components_df.withColumnRenamed("node", "fingerprint")
        grouped_df = materialise(
            distinct_df.join(membership_df, "fingerprint", "left")
            .filter("n > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint",
                "document",
                "coalesce(component, fingerprint) AS component",
            )
        )
        grouped_count = grouped_df.count()
        canonical_df = grouped_df.groupBy("component").agg(
            F.expr(f"{canonical_expr} AS keeper")
        )
        lookup_df = materialise_result(
            lookup_join(grouped_df, canonical_df, ["component"], grouped_count).select(
                "fingerprint", "keeper"
            )
        )
    return lookup_join(
        fingerprints_df, lookup_df, ["fingerprint"], grouped_count
    ).selectExpr("document", "fingerprint", "coalesce(keeper, document) AS keeper")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row, with all columns, per near-duplicate group, even if that row is duplicated."""
    groups_df = group_near_duplicates(docs, shingle_words, radius)
    counts_df = groups_df.groupBy(
        "document", F.expr("document = keeper AS stays")
    ).count()
    duplicates_df = materialise(counts_df.filter("NOT stays OR count > 1"))
    deduplicated_df = drop_rejected(docs, duplicates_df)
    repeated_keys_df = duplicates_df.filter("stays").select("document")
    if repeated_count := repeated_keys_df.count():
        repeated_rows_df = pack_row(docs, DOCUMENT_KEY).join(
            broadcast_if_small(repeated_keys_df, repeated_count),
            "document",
            "left_semi",
        )
        deduplicated_df = deduplicated_df.union(
            repeated_rows_df.groupBy("document")
            .agg(F.first("row").alias("row"))
            .select("row.*")
        )
    return deduplicated_df


def find_hamming_edges(
    distinct_df: DataFrame, radius: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (source, target) edges that transitively connect fingerprints within ``radius`` bits.

    ``distinct_df`` must be unique on ``fingerprint``. Each bucket emits a spanning forest, not all its pairs.
    """
    if not 0 <= radius < bucket_limit.bit_length():
        raise ValueError(
            "The radius must lie between 0 and the binary logarithm of the bucket limit"
        )
    bucket_keys = ["mask", "shared"]
    buckets_df = _build_bounded_buckets(distinct_df, radius, bucket_limit).repartition(
        *bucket_keys
    )
    sorted_df = buckets_df.sortWithinPartitions(*bucket_keys, "fingerprint")
    return sorted_df.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "source bigint, target bigint"
    )


def _build_bounded_buckets(
    distinct_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Bucket fingerprints by their ``shared`` bits under a ``mask``, extending the masks of oversized buckets."""
    bucket_keys, bounded_dfs = ["mask", "shared"], []
    pending_df, masks = distinct_df.selectExpr("fingerprint", "0L AS mask"), {0}
    while True:
        refined_masks = {mask: _refine_mask(mask, radius + 1) for mask in masks}
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{m}L' for m in child_masks)})"
            for mask, child_masks in refined_masks.items()
        )
        pending_df = pending_df.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
        )
        pending_df = pending_df.selectExpr("*", "fingerprint & mask AS shared")
        oversized_df = materialise(
            pending_df.groupBy(bucket_keys).count().filter(f"count > {bucket_limit}")
        )
        oversized_count, masks = oversized_df.selectExpr(
            "count(*)", "collect_set(mask)"
        ).first()
        if not oversized_count:
            return reduce(DataFrame.unionByName, bounded_dfs, pending_df)
        flagged_df = materialise(
            lookup_join(pending_df, oversized_df, bucket_keys, oversized_count)
        )
        bounded_dfs.append(flagged_df.filter("count IS NULL").drop("count"))
        pending_df = flagged_df.filter("count IS NOT NULL")


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits of ``mask`` into bands and return it extended by each, as signed 64-bit integers."""
    bit_values = [
        *(2**bit for bit in range(FINGERPRINT_BITS - 1)),
        -(2 ** (FINGERPRINT_BITS - 1)),
    ]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["mask", "shared"], MAX_BUCKET_SIZE):
        values = batch["fingerprint"].to_numpy()
        _, bucket_ends = run_bounds(
            batch["mask"].to_numpy(), batch["shared"].to_numpy()
        )
        planes = BitPlanes(values.view(np.uint64))
        roots = row_indices = np.arange(len(values))
        queries = row_indices[row_indices + 1 < bucket_ends]
        for offset in range(0, len(queries), QUERIES_PER_CHUNK):
            chunk = queries[offset : offset + QUERIES_PER_CHUNK]
            left, right = planes.within(chunk, bucket_ends[chunk], radius)
            roots = local_connected_components(len(values), roots[left], roots[right])[
                roots
            ]
        is_non_root = roots != row_indices
        yield pa.record_batch(
            {"source": values[is_non_root], "target": values[roots[is_non_root]]}
        )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = b"".join(
            _compute_fingerprint(text.as_buffer().to_pybytes(), shingle_words)
            for text in batch["text"]
        )
        yield pa.record_batch(
            {"document": batch["document"], "fingerprint": np.frombuffer(packed, "<i8")}
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += unpack_bits(chunk).sum(axis=0, dtype=np.uint16)
        shingle_count += len(chunk)
    return np.packbits(2 * bit_counts > shingle_count, bitorder="little").tobytes()
