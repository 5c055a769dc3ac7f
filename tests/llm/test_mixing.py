import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.samples import documents, read_rows
from tripmosaic.llm import mixing, queries
from tripmosaic.llm.corpus import WORD_PATTERN, WORD_COUNT
from tripmosaic.sources.small import create_small_df


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_valid_mix(rows: list[tuple]) -> None:
    """Check (source, size, source_size, target, sampled_size) rows against the reference targets."""
    by_source = defaultdict(list)
    for source, *values in rows:
        by_source[source].append(values)
    totals = {
        source: sum(size for size, *_ in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(totals).items():
        sizes, source_sizes, targets, sampled_sizes = zip(
            *by_source[source], strict=True
        )
        assert set(source_sizes) == {totals[source]}
        assert targets == pytest.approx([target] * len(targets), rel=1e-12)
        assert abs(sum(sampled_sizes) - target) <= max(sizes) / 2 + 1e-6
        assert all(
            sampled in (0, size, 2 * size, 3 * size)
            for sampled, size in zip(sampled_sizes, sizes, strict=True)
        )


def test_sample_documents_meet_targets_without_python_udfs(spark, larger_data_dir):
    mix = queries.curriculum_mix(spark, larger_data_dir)
    rows = mix.collect()
    texts = dict(read_rows(larger_data_dir, "documents", "doc_id", "text"))
    assert {row.doc_id: row["size"] for row in rows} == {
        doc_id: len(re.findall(WORD_PATTERN, texts[doc_id])) for doc_id in texts
    }
    assert_valid_mix([(row.source, *row[1:5]) for row in rows])
    assert not re.search(
        "Python|Pandas|Arrow", mix._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_case_rows_and_exhausted_sources(spark, either_join):
    rows = [(n, "word " * (n % 17), "en", "large") for n in range(300)] + [
        (1, "one two", "en", "Z"),
        (1, "one two", "en", "Z"),
        (2, None, None, "empty"),
        (3, " \n", "en", "empty"),
        (None, "a\xa0b c", "en", None),
        (5, "word " * 50_000, "en", ""),
        (6, "word " * 700, "en", "\U0001f600"),
        (7, "word " * 9_000, "en", "\uffee"),
    ]
    docs = documents(spark, rows)
    schedule = mixing.Schedule.sharpening(docs, (5, 2, 1))
    plan = mixing.plan_mix(docs, schedule, WORD_COUNT).collect()
    assert len(plan) == len(rows)
    assert_valid_mix(
        [(row.row.source, *row[1:4], row["size"] * len(row.positions)) for row in plan]
    )
    repartitioned_plan = mixing.plan_mix(
        docs.repartition(5), schedule, WORD_COUNT
    ).collect()
    assert Counter(map(repr, repartitioned_plan)) == Counter(map(repr, plan))


def test_source_proportions_follow_schedule_throughout_stream(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id < 1000, 'books', 'web') AS source", "10 AS size"
    )
    weights = create_small_df(
        spark,
        [("books", [0, 0, 4]), ("web", [1, 3, 0])],
        "source string, weights array<int>",
    )
    stream = mixing.to_training_order(
        mixing.plan_mix(docs, mixing.Schedule(weights, (0, 0.2, 1)))
    ).collect()
    assert [row.position for row in stream] == pytest.approx(
        [n / 3_000 for n in range(3_000)], abs=1e-3
    )
    books_share_by_decile = [
        sum(row.source == "books" for row in stream[start : start + 300]) / 300
        for start in range(0, 3_000, 300)
    ]
    assert books_share_by_decile == pytest.approx(
        [0, 0, *((n + 0.5) / 8 for n in range(8))], abs=0.01
    )
    assert [row.epoch for row in stream if row.source == "books"] == [0] * 1_000 + [
        1
    ] * 200


def test_unlisted_source_is_excluded_and_others_are_capped_at_max_epochs(spark):
    docs = spark.range(100).selectExpr(
        "id AS doc_id", "if(id < 10, 'a', 'b') AS source", "7 AS size"
    )
    schedule = mixing.Schedule(
        create_small_df(spark, [("a", [1, 1])], "source string, weights array<int>")
    )
    stream = mixing.to_training_order(mixing.plan_mix(docs, schedule))
    assert Counter(row.doc_id for row in stream.collect()) == dict.fromkeys(
        range(10), 3
    )


def test_empty_table_and_invalid_knots(spark):
    docs = documents(spark, [])
    schedule = mixing.Schedule.sharpening(docs, (5, 2, 1))
    assert (
        mixing.to_training_order(mixing.plan_mix(docs, schedule, WORD_COUNT)).collect()
        == []
    )
    with pytest.raises(ValueError):
        mixing.Schedule(schedule.table, (0, 0.5))
