"""Sum the term weights of each text, using a lookup table of any size.

A fixed number of the most frequent terms (the head) are broadcast, which removes hot keys from the join.
The remaining terms (the tail) are hash-sharded and joined to their weights in a shuffle. The sums do not
depend on this split.

Most of a text's terms are in the tail, so they are shuffled as packed arrays at eight bytes each. Term
ranges are processed in sequential waves, each releasing its disk space before the next. Lookup responses
are also arrays, with at most one entry per matched term, and are merged into one row per text and wave
regardless of how many shards were queried.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.expressions import exprs
from tripmosaic.llm.batches import run_starts
from tripmosaic.llm.hashing import spread
from tripmosaic.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    ShardMessages,
    group_by_shard,
    partition_columns,
    rebatch_columns,
    concat_columns,
    pack_messages,
    per_shard,
)
from tripmosaic.operators.reshape import union_all
from tripmosaic.sources.scratch import materialise
from tripmosaic.sources.settings import shuffle_partitions

HEAD_TERMS = 1_000_000
# Each task holds one shard's weights in memory, so the shard count scales with the table size.
SHARD_TERMS = 500_000
LEAST_WAVE_TEXTS, MOST_WAVES = 10_000, 3

# Message kinds and their payloads:
# WEIGHTS: terms and weights. QUESTIONS (lookup requests): keys, flattened terms and term counts per key.
# SETTLED (head sums): keys, word counts and the sums of their broadcast weights.
# ANSWERS (lookup responses): keys and one shard's partial sums.
WEIGHTS, QUESTIONS, SETTLED, ANSWERS = range(4)


class TermBatch(NamedTuple):
    """A batch of texts: ``keys``, ``n_words`` and term ``occurrences`` as (text index, term) array pairs."""

    keys: np.ndarray
    n_words: np.ndarray
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]]


TermExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[TermBatch]]


def sum_weights(
    texts: DataFrame, find_terms: TermExtractor, weights: DataFrame, max_head_terms: int
) -> DataFrame:
    """Return ``n_words`` and the total ``weight`` per distinct ``key``, aggregated from materialised partial sums.

    Duplicate keys count once. ``weights`` has one row per ``term``, with an integer ``weight`` and its
    frequency in ``uses``. Unlisted terms have zero weight.
    """
    spark, n_texts = texts.sparkSession, texts.count()
    cutoff, n_tail_terms = _head_cutoff(weights, max_head_terms)
    n_waves = min(n_texts // LEAST_WAVE_TEXTS, MOST_WAVES) or 1
    shards = math.ceil(
        max(
            max(n_tail_terms / n_waves, n_texts) / SHARD_TERMS,
            shuffle_partitions(spark) / n_waves,
        )
    )
    head = weights.where(f"uses >= {cutoff}").select("term", "weight").toArrow()
    head, wave_sums = (
        np.array([column.to_numpy() for column in head.columns], np.int64),
        [],
    )
    for wave in range(n_waves):
        low = 2**64 * wave // n_waves - 2**63
        high = 2**64 * (wave + 1) // n_waves - 2**63 - 1
        head_broadcast = spark.sparkContext.broadcast(
            head.compress((head[0] >= low) & (head[0] <= high), axis=1)
        )
        tail = (
            weights.where(f"uses < {cutoff}")
            .where(F.col("term").between(low, high))
            .coalesce(shards)
        )
        weight_messages = tail.select("term", "weight").mapInArrow(
            partial(_weight_parcels, shards=shards), MESSAGE_SCHEMA
        )
        emit_lookups = partial(
            _emit_head_sums_and_tail_lookups,
            find_terms=find_terms,
            head=head_broadcast,
            shards=shards,
            low=low,
            high=high,
        )
        messages = texts.mapInArrow(emit_lookups, MESSAGE_SCHEMA).union(weight_messages)
        responses = per_shard(messages, shards, partial(_serve_lookups, shards=shards))
        wave_sums.append(
            materialise(
                per_shard(
                    responses,
                    shards,
                    _merge_partial_sums,
                    "key long, n_words long, weight long",
                )
            )
        )
        head_broadcast.destroy()
    return (
        union_all(wave_sums)
        .groupBy("key")
        .agg(*exprs("max(n_words) AS n_words", "sum(weight) AS weight"))
    )


class _WeightLookup:
    """A term-to-weight lookup table. Most lookups miss, so a bitmap on the terms' low bits prefilters them."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        self.terms = pd.Index(terms)
        self.weights = weights
        self.low_bits = 2 ** (8 * len(terms)).bit_length() - 1
        self.taken = np.zeros(self.low_bits + 1, bool)
        self.taken[terms & self.low_bits] = True

    def among(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``terms`` that are in the table, and their weights."""
        candidates = np.flatnonzero(self.taken.take(terms & self.low_bits))
        indices = self.terms.get_indexer(terms[candidates])
        return candidates[indices >= 0], self.weights[indices[indices >= 0]]


def _head_cutoff(weights: DataFrame, max_head_terms: int) -> tuple[int, int]:
    """Return a ``uses`` cutoff that at most ``max_head_terms`` terms reach, and the number of terms below it.

    Only a small histogram is collected to the driver.
    """
    bucket_bound = F.expr(
        "if(uses < 256, uses + 1, shiftleft(1L, length(bin(uses)))) AS below"
    )
    histogram = sorted(weights.groupBy(bucket_bound).count().collect())
    while histogram and histogram[-1]["count"] <= max_head_terms:
        max_head_terms -= histogram.pop()["count"]
    return histogram[-1].below if histogram else 0, sum(
        n_terms for _, n_terms in histogram
    )


def _weight_parcels(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        [column.cast("int64").to_numpy() for column in batch.columns]
        for batch in batches
    )
    for terms, weights in rebatch_columns(chunks, SHARD_TERMS):
        yield partition_columns(WEIGHTS, spread([terms], shards), [terms, weights])


def _emit_head_sums_and_tail_lookups(
    batches: Iterator[pa.RecordBatch],
    find_terms: TermExtractor,
    head: Broadcast,
    shards: int,
    low: int,
    high: int,
) -> Iterator[pa.RecordBatch]:
    """For terms in [``low``, ``high``], emit each text's sum of head weights and lookup requests for the rest."""
    head_lookup = _WeightLookup(*head.value)
    chunks = (
        _resolve_head_terms(term_batch, head_lookup, low, high)
        for term_batch in find_terms(batches)
    )
    for keys, n_words, head_sums, request_keys, terms in rebatch_columns(
        chunks, SHARD_TERMS
    ):
        yield partition_columns(SETTLED, keys % shards, [keys, n_words, head_sums])
        yield pack_messages(
            QUESTIONS, _build_lookup_requests(request_keys, terms, shards)
        )


def _resolve_head_terms(
    term_batch: TermBatch, head_lookup: _WeightLookup, low: int, high: int
) -> Columns:
    """Return the SETTLED columns, then the key and term of each unresolved occurrence, grouped by text."""
    keys = term_batch.keys.astype(np.int64)
    head_sums = np.zeros(len(term_batch.keys), np.int64)
    unresolved = []
    for text_indices, terms in term_batch.occurrences:
        is_unresolved = (terms >= low) & (terms <= high)
        in_range = np.flatnonzero(is_unresolved)
        hit_indices, weights = head_lookup.among(terms[in_range])
        hit_indices = in_range[hit_indices]
        np.add.at(head_sums, text_indices[hit_indices], weights)
        is_unresolved[hit_indices] = False
        miss_indices = np.flatnonzero(is_unresolved)
        unresolved.append((text_indices[miss_indices], terms[miss_indices]))
    text_indices, terms = concat_columns(unresolved)
    order = text_indices.argsort(kind="stable")
    return (
        keys,
        term_batch.n_words.astype(np.int64),
        head_sums,
        keys[text_indices[order]],
        terms[order],
    )


def _build_lookup_requests(
    keys: np.ndarray, terms: np.ndarray, shards: int
) -> Iterator[tuple]:
    for shard, indices in group_by_shard(spread([terms], shards)):
        starts = run_starts(request_keys := keys[indices])
        yield shard, [
            request_keys[starts],
            terms[indices],
            np.diff(starts, append=len(indices)),
        ]


def _serve_lookups(
    shard: int, delivery: ShardMessages, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one shard's partial sum for each text. Only the weights are held in memory; requests are streamed."""
    lookup = _WeightLookup(*np.zeros((2, 0), np.int64))
    for kind, chunks in delivery:
        if kind == WEIGHTS:
            lookup = _WeightLookup(*concat_columns(chunks))
        elif kind == QUESTIONS:
            for keys, sums in rebatch_columns(
                _sum_matched_weights(chunks, lookup), SHARD_TERMS
            ):
                yield partition_columns(ANSWERS, keys % shards, [keys, sums])
        else:
            yield from (
                pack_messages(SETTLED, [(shard, columns)])
                for columns in rebatch_columns(chunks, SHARD_TERMS)
            )


def _sum_matched_weights(
    requests: Iterable[Columns], lookup: _WeightLookup
) -> Iterator[Columns]:
    """Yield keys and the summed weights of their terms found in ``lookup``, omitting zero sums."""
    for keys, terms, term_counts in requests:
        (hit_indices, weights), term_weights = lookup.among(terms), np.zeros_like(terms)
        term_weights[hit_indices] = weights
        sums = np.add.reduceat(term_weights, term_counts.cumsum() - term_counts)
        yield keys[sums != 0], sums[sums != 0]


def _merge_partial_sums(_: int, delivery: ShardMessages) -> Iterator[pa.RecordBatch]:
    """Merge a shard's sums into one row per key. Only the totals are held in memory; responses are streamed."""
    _, head_chunks = next(delivery)
    keys, n_words, head_sums = concat_columns(head_chunks)
    unique_keys, first_indices, key_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    key_index = pd.Index(unique_keys)
    tail_sums = np.zeros(len(unique_keys), np.int64)
    for _, responses in delivery:
        for keys, partial_sums in responses:
            np.add.at(tail_sums, key_index.get_indexer(keys), partial_sums)
    totals = head_sums[first_indices] + tail_sums // key_counts
    yield pa.record_batch(
        {"key": unique_keys, "n_words": n_words[first_indices], "weight": totals}
    )
