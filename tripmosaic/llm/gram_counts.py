"""Compute Kneser-Ney counts for all n-grams, in shards of bounded size.

N-grams are partitioned by their last two tokens, so every suffix except the unigram is counted in the same
shard. This spreads the n-grams of a frequent word or context across shards. Each shard sends its subtotal
to the shard that owns the word or context and receives the total in reply, so even a hot key has at most
one entry per shard.

Shards are processed in sequential waves, each releasing its disk space before the next starts. The n-grams
are several times larger than the source texts, so they are recomputed rather than persisted.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmosaic.llm.batches import changes
from tripmosaic.llm.grams import NgramEncoder, hash_ngrams, shape_term
from tripmosaic.llm.hashing import spread
from tripmosaic.llm.parcels import (
    MESSAGE_SCHEMA,
    Columns,
    ShardMessages,
    partition_columns,
    rebatch_columns,
    concat_columns,
    pack_messages,
    per_shard,
)
from tripmosaic.llm.vocabulary import SHAPE_IDS
from tripmosaic.operators.reshape import union_all
from tripmosaic.sources.scratch import materialise, scratch_scope

# A task holds one shard's n-grams in memory, so the number of shards grows with the corpus.
SHARD_GRAMS = 500_000

# Message kinds. SUBTOTALS, TOTALS and REPLIES exist per n-gram order, encoded as order * ROLES + role.
# LONGEST: the last word's shape term, the occurrence count, and the tokens in reverse order.
# TALLIES: the columns of ``count_stats_table``.
# SUBTOTALS: the requesting shard, followed by the TOTALS columns.
# TOTALS: for order 1, a word's term, shape term, count and occurrences. For higher orders, a context's term
# and model, the sum of its n-gram counts, and how many of those counts are 1, 2 and greater than 2.
# REPLIES: the owning shard, followed by the summed TOTALS columns for the requested terms in ascending order.
LONGEST, TALLIES, SUBTOTALS, TOTALS, REPLIES, ROLES = range(6)

COUNT_STAT_KEYS = ["length", "shape_term"]
COUNT_STAT_COLUMNS = ["grams", "n", "uses", "once", "twice", "thrice", "four_times"]


class NgramLevel(NamedTuple):
    """A shard's n-grams of a single order.

    ``n`` is the raw count at the highest order and the continuation count (distinct predecessors) below it.
    ``of_longer`` maps each n-gram of the next higher order to the index of its suffix in this level.
    """

    terms: np.ndarray
    shape_terms: np.ndarray
    backwards: list[np.ndarray]
    n: np.ndarray
    uses: np.ndarray
    of_longer: np.ndarray

    @property
    def models(self) -> np.ndarray:
        return self.shape_terms // SHAPE_IDS.stop


class Shard(NamedTuple):
    """A shard's counts, keyed by n-gram order.

    ``levels`` holds the n-grams, ``sums`` the global totals for each n-gram's word or context, and
    ``totals`` the TOTALS of the words and contexts that this shard owns.
    """

    levels: dict[int, NgramLevel]
    sums: dict[int, Columns]
    totals: dict[int, Columns]


@dataclass(frozen=True)
class Sharding:
    """Partitions n-grams into ``waves * tasks`` shards, with one shard per task in each wave."""

    grams: NgramEncoder
    waves: int
    tasks: int

    def longest(self, texts: DataFrame, wave: int) -> DataFrame:
        """Return one wave's messages of highest-order n-grams, pre-aggregated before the shuffle."""

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for level in map(
                _count_ngrams,
                rebatch_columns(self._occurrences(batches, wave), SHARD_GRAMS),
            ):
                yield partition_columns(
                    LONGEST,
                    self._homes(level.models, level.backwards),
                    _level_columns(level),
                )

        return texts.mapInArrow(build_messages, MESSAGE_SCHEMA)

    def due(self, messages: DataFrame, wave: int) -> DataFrame:
        return messages.filter(f"shard DIV {self.tasks} = {wave}")

    def ask(self, shard: int, delivery: ShardMessages) -> Iterator[pa.RecordBatch]:
        """Yield SUBTOTALS and TALLIES messages for a shard's highest-order n-grams and their suffixes."""
        _, chunks = next(delivery)
        for order, level in _build_levels(chunks).items():
            terms, owners, unique_idx, group_ids = self._shared(level)
            if order == 1:
                labels = level.shape_terms
                values = [level.n, level.uses]
            else:
                labels = level.models
                values = [level.n, level.n == 1, level.n == 2, level.n > 2]
                yield _pack_count_stats(
                    shard, order, shape_term(labels, 0), level.n, level.uses
                )
            columns = [
                np.full(len(terms), shard),
                terms,
                labels[unique_idx],
                *_sum_by_group(group_ids, values),
            ]
            yield partition_columns(order * ROLES + SUBTOTALS, owners, columns)

    def open(self, delivery: ShardMessages) -> Shard:
        """Build a ``Shard`` by joining its n-grams with the totals returned by the owning shards."""
        shard = Shard({}, {}, {})
        for kind, chunks in delivery:
            order, role = divmod(kind, ROLES)
            if role == LONGEST:
                shard.levels.update(_build_levels(chunks))
            elif role == TOTALS:
                shard.totals[order] = concat_columns(chunks)
            elif role == REPLIES:
                senders, *sums = concat_columns(chunks)
                _, owners, _, group_ids = self._shared(shard.levels[order])
                reply_idx = np.empty(len(owners), np.int64)
                reply_idx[_argsort_shards(owners)] = _argsort_shards(senders)
                shard.sums[order] = [column[reply_idx][group_ids] for column in sums]
        return shard

    def _homes(self, models: np.ndarray, reversed_tokens: Columns) -> np.ndarray:
        return spread([models, *reversed_tokens[:2]], self.waves * self.tasks)

    def _occurrences(
        self, batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[Columns]:
        for model, _, tokenised in self.grams.by_model(batches):
            _, shapes, reversed_tokens = self.grams.longest(tokenised)
            wave_idx = np.flatnonzero(
                self._homes(np.array([model]), reversed_tokens) // self.tasks == wave
            )
            yield shape_term(model, shapes[wave_idx]), np.ones_like(wave_idx), *(
                tokens[wave_idx] for tokens in reversed_tokens
            )

    def _shared(self, level: NgramLevel) -> Columns:
        """Group unigrams by word, or longer n-grams by context.

        Returns the distinct terms, their owning shards, and the two index arrays from ``groups``.
        """
        key_tokens = level.backwards[1:] or level.backwards
        terms = hash_ngrams(level.models, key_tokens)
        unique_idx, group_ids = groups(terms)
        owners = self._homes(
            level.models[unique_idx], [tokens[unique_idx] for tokens in key_tokens[:2]]
        )
        return terms[unique_idx], owners, unique_idx, group_ids


def materialize_totals(texts: DataFrame, sharding: Sharding) -> DataFrame:
    """Compute and persist the cross-shard aggregates as TOTALS, REPLIES and TALLIES messages."""
    waves = range(sharding.waves)
    tasks = sharding.tasks
    with scratch_scope(texts.sparkSession) as persist:
        wave_subtotals = (
            per_shard(sharding.longest(texts, wave), tasks, sharding.ask)
            for wave in waves
        )
        subtotals = union_all([materialise(df) for df in wave_subtotals])
        return union_all(
            [
                persist(
                    per_shard(sharding.due(subtotals, wave), tasks, _aggregate_totals)
                )
                for wave in waves
            ]
        )


def count_stats_table(totals: DataFrame, sharding: Sharding) -> DataFrame:
    """Sum COUNT_STAT_COLUMNS by n-gram ``length`` and model, and for unigrams also by shape."""
    schema = ", ".join(f"{name} long" for name in COUNT_STAT_KEYS + COUNT_STAT_COLUMNS)
    shard_stats = per_shard(
        totals.filter(f"kind = {TALLIES}"), sharding.tasks, _unpack_count_stats, schema
    )
    return (
        shard_stats.groupBy(*COUNT_STAT_KEYS)
        .sum(*COUNT_STAT_COLUMNS)
        .toDF(*COUNT_STAT_KEYS, *COUNT_STAT_COLUMNS)
    )


def map_shards(
    texts: DataFrame,
    totals: DataFrame,
    sharding: Sharding,
    func: Callable[[Shard], Iterator[pa.RecordBatch]],
    schema: str,
) -> Iterator[DataFrame]:
    """Apply ``func`` to each shard, yielding one DataFrame per wave."""
    for wave in range(sharding.waves):
        messages = sharding.longest(texts, wave).union(sharding.due(totals, wave))
        yield per_shard(
            messages,
            sharding.tasks,
            lambda _, delivery: func(sharding.open(delivery)),
            schema,
        )


def groups(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct term, in ascending term order, and the group id of every element."""
    return _group_sorted_terms(terms, _argsort_hashes(terms))


def _argsort_hashes(terms: np.ndarray) -> np.ndarray:
    """Return the indices that sort an array of hashes, faster than a direct ``argsort``.

    A plain sort with the indices packed into the low bits leaves the final ``argsort`` nearly sorted input.
    """
    index_mask = 2 ** len(terms).bit_length() - 1
    approx_order = terms & ~index_mask | np.arange(len(terms))
    approx_order.sort()
    approx_order &= index_mask
    return approx_order[terms[approx_order].argsort(kind="stable")]


def _group_sorted_terms(
    terms: np.ndarray, sort_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = changes(terms[sort_idx])
    group_ids = np.empty(len(terms), np.int64)
    group_ids[sort_idx] = is_first.cumsum() - 1
    return sort_idx[is_first], group_ids


def _sum_by_group(
    group_ids: np.ndarray, values: Iterable[np.ndarray]
) -> list[np.ndarray]:
    return [np.bincount(group_ids, column).astype(np.int64) for column in values]


def _argsort_shards(shards: np.ndarray) -> np.ndarray:
    return shards.astype(np.min_scalar_type(shards.max())).argsort(kind="stable")


def _level_columns(level: NgramLevel) -> Columns:
    return level.shape_terms, level.uses, *level.backwards


def _count_ngrams(columns: Columns) -> NgramLevel:
    """Aggregate columns in the LONGEST layout into distinct n-grams, with their occurrence counts as ``n``."""
    shape_terms, occurrences, *reversed_tokens = columns
    terms = hash_ngrams(shape_terms // SHAPE_IDS.stop, reversed_tokens)
    unique_idx, group_ids = groups(terms)
    (occurrences,), reversed_tokens = _sum_by_group(group_ids, [occurrences]), [
        tokens[unique_idx] for tokens in reversed_tokens
    ]
    return NgramLevel(
        terms[unique_idx],
        shape_terms[unique_idx],
        reversed_tokens,
        occurrences,
        occurrences,
        group_ids,
    )


def _build_levels(chunks: Iterable[Columns]) -> dict[int, NgramLevel]:
    """Build a level for every order from the highest-order n-grams, which are aggregated incrementally."""
    levels = []
    for columns in rebatch_columns(chunks, 2 * SHARD_GRAMS):
        levels = [
            _count_ngrams(concat_columns([*map(_level_columns, levels), columns]))
        ]
    while len(levels[0].backwards) > 1:
        suffixes = _count_ngrams(_level_columns(levels[0])[:-1])
        levels.insert(0, suffixes._replace(n=np.bincount(suffixes.of_longer)))
    return dict(enumerate(levels, 1))


def _aggregate_totals(shard: int, delivery: ShardMessages) -> Iterator[pa.RecordBatch]:
    """Sum the subtotals of the words and contexts this shard owns, and reply to the requesting shards."""
    for kind, chunks in delivery:
        if kind == TALLIES:
            yield pack_messages(TALLIES, [(shard, concat_columns(chunks))])
            continue
        order, (requesters, terms, labels, *subtotals) = kind // ROLES, concat_columns(
            chunks
        )
        sort_idx = _argsort_hashes(terms)
        unique_idx, group_ids = _group_sorted_terms(terms, sort_idx)
        sums, requested_ids = _sum_by_group(group_ids, subtotals), group_ids[sort_idx]
        yield pack_messages(
            order * ROLES + TOTALS,
            [(shard, [terms[unique_idx], labels[unique_idx], *sums])],
        )
        replies = [
            np.full(len(requested_ids), shard),
            *(column[requested_ids] for column in sums),
        ]
        yield partition_columns(order * ROLES + REPLIES, requesters[sort_idx], replies)
        if order == 1:
            yield _pack_count_stats(shard, order, labels[unique_idx], *sums)


def _pack_count_stats(
    shard: int,
    order: int,
    labels: np.ndarray,
    counts: np.ndarray,
    occurrences: np.ndarray,
) -> pa.RecordBatch:
    sums = _sum_by_group(
        labels,
        [
            np.ones_like(counts),
            counts,
            occurrences,
            *(counts == k for k in (1, 2, 3, 4)),
        ],
    )
    seen_labels = np.flatnonzero(sums[0])
    return pack_messages(
        TALLIES,
        [
            (
                shard,
                [
                    np.full(len(seen_labels), order),
                    seen_labels,
                    *(column[seen_labels] for column in sums),
                ],
            )
        ],
    )


def _unpack_count_stats(_: int, delivery: ShardMessages) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(concat_columns(chunks), COUNT_STAT_KEYS + COUNT_STAT_COLUMNS)
        for _, chunks in delivery
    )
