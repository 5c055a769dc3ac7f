"""The low-quality texts in these tests are synthetic, created by corrupting generated text."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import documents, random_text, read_rows
from tripmosaic.llm import kneser_ney, quality, queries, sharded_weights
from tripmosaic.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    LanguageModels,
    estimate_discounts,
)
from tripmosaic.llm.vocabulary import END, LOOP, SHAPE_IDS, START, tokenise
from tripmosaic.sources.small import create_small_df


class ReferenceModel:
    """Dictionary-based reference implementation of the recursive Kneser-Ney definition."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.known = {word: shape for text in texts for word, shape in self.words(text)}
        self.shapes = Counter(self.known.values())
        self.outcomes = [*self.known, *(("unknown", shape) for shape in SHAPE_IDS)]
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for context_length in reversed(range(order)):
            count_of_counts = Counter(counts.values())
            self.discounts[context_length] = (
                0,
                *estimate_discounts(
                    *(count_of_counts[count] for count in (1, 2, 3, 4))
                ),
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def words(text: str) -> list[tuple]:
        word_shapes = zip(
            text.split(), tokenise(pa.array([text])).shapes.tolist(), strict=True
        )
        return [
            *((LOOP if shape == LOOP else word, shape) for word, shape in word_shapes),
            (END, END),
        ]

    def grams(self, text: str) -> list[tuple]:
        tokens = [START] * (self.order - 1)
        tokens += [
            word if word in self.known else ("unknown", shape)
            for word, shape in self.words(text)
        ]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def base_probability(self, token) -> float:
        share = (
            1
            if token in self.known
            else (self.shapes[token[1]] + 1) / (len(self.known) + len(SHAPE_IDS))
        )
        return share / (len(self.known) + 1)

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if ngram[1:]
            else self.base_probability(ngram[0])
        )
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram) - 1]
        count = next_counts.get(ngram[-1], 0)
        discounted_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(next_counts.values())

    def nats(self, text: str) -> float:
        ngrams = self.grams(text)
        loop_probs = [
            1 / (len(self.known) + 1) for word, _ in self.words(text) if word == LOOP
        ]
        probs = [*map(self.probability, ngrams), *loop_probs]
        return -sum(map(math.log, probs)) / len(ngrams)


def test_discounts_match_published_formula():
    assert estimate_discounts(100, 50, 30, 20) == pytest.approx((0.5, 1.1, 3 - 4 / 3))
    assert (
        estimate_discounts(100, 50, 0, 0)
        == estimate_discounts(1, 1, 100, 1)
        == FALLBACK_DISCOUNTS
    )


def test_only_sustained_repetition_within_one_text_is_marked_as_loop():
    texts = pa.array(["buy now " * 8, "a " * 6, "a " * 6, random_text(1)])
    _, tokens, lengths = tokenise(texts)
    assert lengths.tolist() == [16, 6, 6, 80]
    assert np.flatnonzero(tokens == LOOP).tolist() == list(range(10, 16))


def test_three_consecutive_doubled_words_within_one_text_are_marked_as_loop():
    texts = pa.array(
        [
            "so so it it it is is",
            "very very far far away now now",
            "then then we we",
            "go go",
        ]
    )
    assert np.flatnonzero(tokenise(texts).tokens == LOOP).tolist() == [1, 3, 4, 6]


@pytest.mark.parametrize(
    "order, head_sizes", [(3, (0, 300, 10**6)), (1, (10,)), (4, (300,))]
)
def test_cross_entropy_matches_reference(spark, order, head_sizes):
    training = {
        "large": [random_text(n, 200) for n in range(40)],
        "tiny": ["a b a b a c", "a"],
    }
    rows = [(model, text) for model, texts in training.items() for text in texts]
    models = LanguageModels.fit(
        create_small_df(spark, rows, "model string, text string").coalesce(2), order
    )
    reference_models = {
        model: ReferenceModel(texts, order) for model, texts in training.items()
    }
    for model in reference_models.values():
        for *context, _ in model.grams(random_text(0, 3)):
            assert sum(
                model.probability((*context, token)) for token in model.outcomes
            ) == pytest.approx(1)

    eval_rows = [
        (model, text)
        for model in training
        for text in (random_text(0, 200), random_text(99), "a", " ÜBER!! 12 |\n" * 9)
    ]
    texts = create_small_df(
        spark,
        [(key, *row) for key, row in enumerate(eval_rows)] * 2,
        "key long, model string, text string",
    )
    for head_terms in head_sizes:
        actual = sorted(models.cross_entropy(texts.coalesce(2), head_terms).collect())
        assert [row.nats for row in actual] == pytest.approx(
            [reference_models[model].nats(text) for model, text in eval_rows], abs=1e-4
        )
        assert [row.n_words for row in actual] == [
            len(text.split()) for _, text in eval_rows
        ]


def test_vocabulary_includes_rare_training_words(spark):
    training = [*(random_text(n, 200) for n in range(20)), "a solitary word"]
    rows = [("en", text) for text in training]
    models = LanguageModels.fit(
        create_small_df(spark, rows, "model string, text string").coalesce(2), order=1
    )
    assert models.weights.count() - len(SHAPE_IDS) == len(
        {END, *" ".join(training).split()}
    )
    eval_rows = [(1, "en", "solitary"), (2, "en", "unheardof")]
    texts = create_small_df(spark, eval_rows, "key long, model string, text string")
    seen_once, never_seen = sorted(models.cross_entropy(texts).collect())
    assert seen_once.nats < never_seen.nats


def test_order_of_rare_words_with_same_shape_affects_cross_entropy(spark):
    rows = [
        ("en", text)
        for text in (*(random_text(n, 200) for n in range(60)), "amber birch cedar")
    ]
    models = LanguageModels.fit(
        create_small_df(spark, rows, "model string, text string").coalesce(2)
    )
    eval_rows = [(1, "en", "amber birch cedar"), (2, "en", "cedar birch amber")]
    texts = create_small_df(spark, eval_rows, "key long, model string, text string")
    original, reordered = sorted(models.cross_entropy(texts).collect())
    assert original.nats + 1 < reordered.nats


def test_accuracy_on_held_out_labels(spark, larger_data_dir):
    docs, labels = (
        queries.read_table(spark, larger_data_dir, name)
        for name in ("documents", "labels")
    )
    classified = quality.classify(
        docs, quality.get_trusted_ids(labels.filter("doc_id % 2 = 0"))
    ).collect()
    keep_by_id = {row.document.doc_id: row.keep for row in classified}
    held_out = [
        (doc_id, is_good)
        for doc_id, is_good in read_rows(larger_data_dir, "labels", "doc_id", "quality")
        if doc_id % 2
    ]
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, is_good in held_out if is_good]) >= 0.97
    )
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, is_good in held_out if not is_good])
        <= 0.03
    )
    band_counts = Counter(row.band for row in classified if row.lang == "en")
    assert all(
        abs(count / band_counts.total() - 1 / 3) < 0.05
        for count in band_counts.values()
    )


def test_edge_case_rows(spark, no_broadcasts):
    rng = random.Random(0)
    good_rows = [(n, random_text(n, 150), "en" if n < 40 else None) for n in range(80)]
    good_rows += [
        (100, random_text(100, 100_000)),
        (101, random_text(101)),
        (101, random_text(101)),
        (None, random_text(102)),
    ]
    unscored_rows = [(110, "?? ?? ??", "no trusted text")]
    bad_rows = [
        (120, None),
        (121, " \n"),
        (101, random_text(103).upper().replace(" ", "!! ")),
        (None, "again and " * 100, None),
        (122, " ".join("".join(rng.choices("qxzjv", k=9)) for _ in range(200))),
    ]
    labels = [(n, 1, None if n % 2 else 0) for n in (*range(30), *range(40, 70), 120)]
    labels += [(122, 1, 0), (122, 0, 0), (None, 1, 0), (110, None, None)]
    trusted_ids = quality.get_trusted_ids(
        create_small_df(spark, labels, "doc_id bigint, quality int, toxic int")
    )
    docs = documents(spark, good_rows + unscored_rows + bad_rows)
    filtered_df = quality.drop_low_quality(docs, trusted_ids)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row[:2] for row in good_rows + unscored_rows
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, random_text(1))])
    empty_ids = spark.range(0).toDF("doc_id")
    assert [row[2:] for row in quality.classify(docs, empty_ids).collect()] == [
        (None, None, None, True)
    ]
    assert quality.classify(docs.limit(0), docs).collect() == []


def test_cross_entropy_matches_reference_with_multiple_waves_and_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "LEAST_WAVE_GRAMS", 100)
    monkeypatch.setattr(sharded_weights, "LEAST_WAVE_TEXTS", 2)
    monkeypatch.setattr(sharded_weights, "SHARD_TERMS", 400)
    training = [random_text(n, 200) for n in range(20)]
    eval_texts = [random_text(n, 200) for n in range(17, 23)]
    rows = [("en", text) for text in training]
    models = LanguageModels.fit(
        create_small_df(spark, rows, "model string, text string").coalesce(2)
    )
    rows = [(key, "en", text) for key, text in enumerate(eval_texts, -3)] * 2
    actual_df = models.cross_entropy(
        create_small_df(spark, rows, "key long, model string, text string"), 50
    )
    expected = list(map(ReferenceModel(training, 3).nats, eval_texts))
    assert [row.nats for row in sorted(actual_df.collect())] == pytest.approx(
        expected, abs=1e-4
    )


def test_model_files_are_deleted_before_fitting_next_fold(spark, monkeypatch):
    original_fit = LanguageModels.fit
    files_by_fold = []

    def fit_spy(texts, order):
        assert not any(file.exists() for files in files_by_fold for file in files)
        models = original_fit(texts, order)
        files_by_fold.append(
            [Path(urlparse(file).path) for file in models.weights.inputFiles()]
        )
        assert all(file.exists() for file in files_by_fold[-1])
        return models

    monkeypatch.setattr(LanguageModels, "fit", fit_spy)
    docs = documents(spark, [(n, random_text(n)) for n in range(20)])
    assert quality.classify(docs, docs, order=1).filter("perplexity > 0").count() == 20
    assert len(files_by_fold) == 2 and all(files_by_fold)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_skewed_word_is_counted_across_shards_and_waves(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "LEAST_WAVE_GRAMS", 1_500)
    monkeypatch.setattr(kneser_ney, "SHARD_GRAMS", 700)
    training = {
        "en": [random_text(n, 100).replace(" ", " the ") for n in range(20)],
        "tiny": ["a b a"],
    }
    rows = [(model, text) for model, texts in training.items() for text in texts]
    models = LanguageModels.fit(
        create_small_df(spark, rows, "model string, text string").coalesce(2), order
    )
    terms = [row.term for row in models.weights.collect()]
    assert len(terms) == len(set(terms))
    rows_per_file = [
        pq.read_metadata(urlparse(file).path).num_rows
        for file in models.weights.inputFiles()
    ]
    assert max(rows_per_file) < len(terms) / 3
    eval_rows = [
        (model, text)
        for model in training
        for text in (training["en"][0], random_text(99), "a b")
    ]
    rows = [(key, *row) for key, row in enumerate(eval_rows)]
    actual_df = models.cross_entropy(
        create_small_df(spark, rows, "key long, model string, text string").coalesce(1)
    )
    expected = [
        ReferenceModel(training[model], order).nats(text) for model, text in eval_rows
    ]
    assert [row.nats for row in sorted(actual_df.collect())] == pytest.approx(
        expected, abs=1e-4
    )
