"""Encode texts as n-grams, each identified by a 64-bit hash of its model and its tokens in reverse order."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmosaic.llm.batches import split_by_bytes
from tripmosaic.llm.hashing import HASH_SEED, extended
from tripmosaic.llm.vocabulary import END, SHAPE_IDS, START, TokenisedBatch, tokenise

MAX_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes texts as n-grams. A model's id is its index in ``models``."""

    models: tuple[str, ...]
    order: int

    def __post_init__(self):
        if self.order < 1:
            raise ValueError("The order of the n-grams must be at least 1")

    def by_model(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch, TokenisedBatch]]:
        """Split batches by model, yielding (model id, rows, tokenised texts)."""
        model_ids = {name: i for i, name in enumerate(self.models)}
        for batch in split_by_bytes(batches, "text", MAX_BATCH_BYTES):
            for name in sorted(model_ids.keys() & batch["model"].unique().to_pylist()):
                rows = batch.filter(pc.equal(batch["model"], name))
                yield model_ids[name], rows, tokenise(rows["text"])

    def longest(
        self, tokenised: TokenisedBatch
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the text index, shape and reversed tokens of the highest-order n-gram at each word and END."""
        shapes, tokens, lengths = tokenised
        ends = np.cumsum(lengths)
        reversed_tokens = [np.insert(tokens, ends, END)]
        starts = ends - lengths + np.arange(len(lengths))
        while len(reversed_tokens) < self.order:
            reversed_tokens.append(np.roll(reversed_tokens[-1], 1))
            reversed_tokens[-1][starts] = START
        return (
            np.repeat(np.arange(len(lengths)), lengths + 1),
            np.insert(shapes, ends, END),
            reversed_tokens,
        )

    def of(
        self, model: int, tokenised: TokenisedBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text indices, terms) for the START contexts, then the shapes, then each order from 1 up."""
        num_texts = len(tokenised.lengths)
        start_hashes = ngram_hashes = hash_ngrams(np.array([model]), [])
        for _ in range(self.order - 1):
            yield np.arange(num_texts), (
                start_hashes := extended(start_hashes, np.full(num_texts, START))
            )
        text_idx, shapes, reversed_tokens = self.longest(tokenised)
        yield text_idx, shape_term(model, shapes)
        for tokens in reversed_tokens:
            yield text_idx, (ngram_hashes := extended(ngram_hashes, tokens))


def hash_ngrams(
    models: np.ndarray, reversed_tokens: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the 64-bit hash of each n-gram, given its model id and its tokens in reverse order."""
    seeds = extended(np.array([HASH_SEED]), np.arange(models.max(initial=0) + 1))
    return reduce(extended, reversed_tokens, seeds[models])


def shape_term(model: int, shape: int | np.ndarray) -> int | np.ndarray:
    return model * SHAPE_IDS.stop + shape
