"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), trained and scored with joins.

Every word in the training text is in the vocabulary, and the n-gram tables are unpruned, so they grow with
the corpus. Unigrams are interpolated with a uniform distribution over the known tokens plus one unknown
word. Only the unknown word's probability is split by word shape, in proportion to the number of known
tokens with each shape.

A text's log probability is a plain sum of weights over its word shapes and its n-grams of all orders. A
shape's weight is the log probability of an unknown word with that shape. An n-gram's weight is its log
probability gain over backing off, plus its log backoff weight as a context; unseen n-grams have zero
weight. The weights can therefore be sharded by hash and joined.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmosaic.llm.corpus import WORD_PATTERN
from tripmosaic.llm.gram_counts import (
    SHARD_GRAMS,
    Shard,
    Sharding,
    groups,
    map_shards,
    materialize_totals,
    count_stats_table,
)
from tripmosaic.llm.grams import NgramEncoder, shape_term
from tripmosaic.llm.parcels import Columns, concat_columns
from tripmosaic.llm.sharded_weights import HEAD_TERMS, TermBatch, sum_weights
from tripmosaic.llm.vocabulary import LOOP, SHAPE_IDS
from tripmosaic.operators.reshape import union_all
from tripmosaic.sources.scratch import scratch_scope
from tripmosaic.sources.small import collect_bounded_rows, create_small_df

LEAST_WAVE_GRAMS, MOST_WAVES = 1_000_000, 4
# Assumed bytes per word, including its space, for sizing waves and shards. The true minimum is a third of this.
WORD_BYTES = 6
# Weights are fixed-point integers with this many units per nat, so sums are independent of summation order.
UNITS_PER_NAT = 2**16
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
HAS_WORDS = f"text RLIKE r'{WORD_PATTERN}'"
WEIGHT_COLUMNS = "term long, weight long, uses long"
# Terms are sorted within a shard, so the delta encoding of Parquet v2 stores them compactly.
COMPACT = {"parquet.writer.version": "v2"}


@dataclass(frozen=True)
class LanguageModels:
    """Independent language models, stored as one table of ``term``, ``weight`` and training count ``uses``."""

    grams: NgramEncoder
    weights: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, order: int = 3) -> "LanguageModels":
        """Train one unpruned model per value of ``model`` on all of its ``text``."""
        texts = texts.filter(HAS_WORDS).select("model", "text")
        bytes_by_model = texts.groupBy("model").agg(F.sum(F.octet_length("text")))
        bytes_by_model = dict(
            collect_bounded_rows(bytes_by_model, "The list of language models")
        )
        grams = NgramEncoder(tuple(sorted(bytes_by_model)), order)
        n_words = sum(bytes_by_model.values()) // WORD_BYTES
        n_waves = min(n_words // LEAST_WAVE_GRAMS, MOST_WAVES) or 1
        sharding = Sharding(
            grams, n_waves, math.ceil(n_words / n_waves / SHARD_GRAMS) or 1
        )
        with scratch_scope(texts.sparkSession) as persist:
            totals = materialize_totals(texts, sharding)
            estimates = _ModelParams.of(
                collect_bounded_rows(
                    count_stats_table(totals, sharding), "The tallies"
                ),
                grams,
            )
            shape_df = create_small_df(
                texts.sparkSession, estimates.shape_weights, WEIGHT_COLUMNS
            ).coalesce(1)
            ngram_dfs = map_shards(
                texts,
                totals,
                sharding,
                partial(_compute_shard_weights, estimates=estimates),
                WEIGHT_COLUMNS,
            )
            weight_dfs = [persist(df, **COMPACT) for df in (shape_df, *ngram_dfs)]
        return cls(grams, union_all(weight_dfs))

    def cross_entropy(
        self, texts: DataFrame, head_terms: int = HEAD_TERMS
    ) -> DataFrame:
        """Return ``n_words`` and the per-token cross-entropy ``nats`` for each ``key``.

        A ``key`` identifies a pair of ``model`` and ``text``. The end of a text counts as a token. Texts
        with no words or no matching model are dropped.
        """
        texts = texts.filter(HAS_WORDS).select("key", "model", "text")
        sums = sum_weights(
            texts, partial(_extract_terms, grams=self.grams), self.weights, head_terms
        )
        return sums.selectExpr(
            "key", "n_words", f"-weight / (n_words + 1) / {UNITS_PER_NAT} AS nats"
        )


def estimate_discounts(*count_of_counts: int) -> tuple[float, ...]:
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        count
        - (count + 1) * scale * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True, eq=False)
class _ModelParams:
    """Parameters shared by all shards: ``discounts`` by order, model and count, and the unigram constants.

    For each model, ``total`` is the unigram count total and ``even`` is each token's uniform share of the
    discounted probability mass. ``unknown`` splits that share by shape, giving the unigram probability of
    an unknown word.
    """

    discounts: np.ndarray
    total: np.ndarray
    even: np.ndarray
    unknown: np.ndarray
    shape_weights: list[tuple[int, int, int]]

    @classmethod
    def of(cls, count_stats: Sequence[Row], grams: NgramEncoder) -> Self:
        """Estimate the parameters from the collected count statistics.

        LOOP does not identify the word it replaces, so its weight also includes the cost of a uniform
        choice over the vocabulary.
        """
        stats = np.zeros(
            (7, grams.order + 1, len(grams.models), SHAPE_IDS.stop), np.int64
        )
        for order, term, *values in count_stats:
            stats[:, order, *divmod(term, SHAPE_IDS.stop)] = values
        (n_tokens, n, uses), count_of_counts = stats[:3, 1], stats[3:].sum(axis=-1)
        discounts = np.empty((*count_of_counts.shape[1:], 3))
        for order, model in np.ndindex(discounts.shape[:2]):
            discounts[order, model] = estimate_discounts(
                *count_of_counts[:, order, model].tolist()
            )

        vocab_size, total, (n1, n2) = (
            n_tokens.sum(axis=1),
            n.sum(axis=1),
            count_of_counts[:2, 1],
        )
        uniform_probs = (
            (discounts[1].T * [n1, n2, vocab_size - n1 - n2]).sum(axis=0)
            / total
            / (vocab_size + 1)
        )
        unknown_probs = (
            uniform_probs[:, None]
            * (n_tokens + 1)
            / (vocab_size[:, None] + len(SHAPE_IDS))
        )
        nats = np.log(unknown_probs)
        nats[:, LOOP] -= np.log(vocab_size + 1)
        shape_keys = [
            (model, shape) for model in range(len(grams.models)) for shape in SHAPE_IDS
        ]
        weights = [
            (shape_term(*key), int(_to_fixed_point(nats[key])), int(uses[key]))
            for key in shape_keys
        ]
        return cls(discounts, total, uniform_probs, unknown_probs.ravel(), weights)

    def discounted(self, order: int, models: np.ndarray, n: np.ndarray) -> np.ndarray:
        return n - self.discounts[order][models, np.minimum(n, 3) - 1]

    def word_chances(self, models: np.ndarray, n: np.ndarray) -> np.ndarray:
        return self.discounted(1, models, n) / self.total[models] + self.even[models]

    def backoffs(
        self,
        order: int,
        models: np.ndarray,
        total: np.ndarray,
        *count_of_counts: np.ndarray,
    ) -> np.ndarray:
        """Return each context's backoff weight: the fraction of its ``total`` removed by discounting."""
        by_count = zip(self.discounts[order].T, count_of_counts, strict=True)
        return sum(discount[models] * n_grams for discount, n_grams in by_count) / total


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * UNITS_PER_NAT).astype(np.int64)


def _compute_shard_weights(
    shard: Shard, estimates: _ModelParams
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one weight row per term in the shard.

    A term maps to the same shard as an n-gram and as a context, so both weights can be summed locally.
    """
    if contributions := list(_compute_ngram_and_backoff_weights(shard, estimates)):
        terms, nats, uses = concat_columns(contributions)
        contributions.clear()
        unique_indices, group_ids = groups(terms)
        weights = _to_fixed_point(np.bincount(group_ids, nats))
        max_uses = np.zeros(len(unique_indices), np.int64)
        np.maximum.at(max_uses, group_ids, uses)
        yield pa.record_batch(
            {"term": terms[unique_indices], "weight": weights, "uses": max_uses}
        )


def _compute_ngram_and_backoff_weights(
    shard: Shard, estimates: _ModelParams
) -> Iterator[Columns]:
    """Yield ``(terms, nats, uses)`` for the n-grams' log probability gains and the contexts' log backoffs."""
    for order, (terms, labels, total, *rest) in shard.totals.items():
        if order == 1:
            probs = estimates.word_chances(labels // SHAPE_IDS.stop, total)
            yield terms, np.log(probs / estimates.unknown[labels]), *rest
        else:
            yield terms, np.log(estimates.backoffs(order, labels, total, *rest)), total
    for order, level in shard.levels.items():
        total, *count_of_counts = shard.sums[order]
        if order == 1:
            probs = estimates.word_chances(level.models, total)
        else:
            discounted_probs = (
                estimates.discounted(order, level.models, level.n) / total
            )
            backoff_probs = estimates.backoffs(
                order, level.models, total, *count_of_counts
            )
            backoff_probs *= probs[shard.levels[order - 1].of_longer]
            probs = discounted_probs + backoff_probs
            yield level.terms, np.log1p(discounted_probs / backoff_probs), level.uses


def _extract_terms(
    batches: Iterator[pa.RecordBatch], grams: NgramEncoder
) -> Iterator[TermBatch]:
    for model, rows, tokenised in grams.by_model(batches):
        yield TermBatch(
            rows["key"].to_numpy(), tokenised.lengths, grams.of(model, tokenised)
        )
