import numpy as np
import pyarrow as pa
import pytest

from tripmosaic.llm import sharded_weights
from tripmosaic.llm.sharded_weights import TermBatch, sum_weights

N_TERMS = 240
TERMS = np.random.default_rng(0).integers(-(2**63), 2**63, N_TERMS)


def every_term(batches):
    for batch in batches:
        keys = batch["key"].to_numpy()
        occurrences = np.arange(len(keys)).repeat(N_TERMS), np.tile(TERMS, len(keys))
        yield TermBatch(keys, np.full(len(keys), N_TERMS), [occurrences])


@pytest.fixture
def weights(spark):
    rows = [(term, weight, 1) for weight, term in enumerate(TERMS.tolist())]
    return spark.createDataFrame(rows, "term long, weight long, uses long").coalesce(1)


@pytest.fixture
def python_steps(weights, monkeypatch):
    """Capture the DataFrame returned by each ``mapInArrow`` call."""
    outputs = []
    original_map_in_arrow = type(weights).mapInArrow

    def map_in_arrow_spy(*args):
        outputs.append(original_map_in_arrow(*args).localCheckpoint())
        return outputs[-1]

    monkeypatch.setattr(type(weights), "mapInArrow", map_in_arrow_spy)
    return outputs


def test_no_step_emits_a_row_per_text_and_shard(
    spark, weights, python_steps, monkeypatch
):
    monkeypatch.setattr(sharded_weights, "shuffle_partitions", lambda spark: 8)
    sums = sum_weights(spark.range(-250, 250, 1, 1).toDF("key"), every_term, weights, 0)
    assert sorted(sums.collect()) == [
        (key, N_TERMS, sum(range(N_TERMS))) for key in range(-250, 250)
    ]
    assert max(step.count() for step in python_steps) == 500


def test_each_weight_is_shuffled_in_only_one_wave(spark, weights, monkeypatch):
    shuffled_rows = spark.sparkContext.accumulator(0)
    original_weight_parcels = sharded_weights._weight_parcels

    def weight_parcels_spy(batches, shards):
        batches = list(batches)
        shuffled_rows.add(sum(map(len, batches)))
        return original_weight_parcels(batches, shards)

    monkeypatch.setattr(sharded_weights, "_weight_parcels", weight_parcels_spy)
    monkeypatch.setattr(sharded_weights, "LEAST_WAVE_TEXTS", 2)
    sums = sum_weights(spark.range(0, 4, 1, 1).toDF("key"), every_term, weights, 0)
    assert sorted(sums.collect()) == [
        (key, N_TERMS, sum(range(N_TERMS))) for key in range(4)
    ]
    assert shuffled_rows.value == N_TERMS


def test_small_text_batches_are_coalesced_into_shared_messages(spark):
    batches = [pa.record_batch({"key": [key]}) for key in range(50)]
    empty_head = spark.sparkContext.broadcast(np.zeros((2, 0), np.int64))
    messages = sharded_weights._emit_head_sums_and_tail_lookups(
        batches, every_term, empty_head, 4, -(2**63), 2**63 - 1
    )
    kinds = pa.Table.from_batches(messages)["kind"].to_pylist()
    assert (
        kinds.count(sharded_weights.QUESTIONS)
        == kinds.count(sharded_weights.SETTLED)
        == 4
    )


@pytest.mark.parametrize("head_terms", [0, N_TERMS])
def test_unknown_term_with_low_bit_collision_has_zero_weight(
    spark, weights, head_terms
):
    colliding_weights = weights.selectExpr(
        "term ^ shiftleft(weight % 2, 50) AS term", "weight", "uses"
    )
    sums = sum_weights(
        spark.range(0, 2, 1, 1).selectExpr("7L AS key"),
        every_term,
        colliding_weights,
        head_terms,
    )
    assert sums.collect() == [(7, N_TERMS, sum(range(0, N_TERMS, 2)))]
