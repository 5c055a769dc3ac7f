"""Tests for benchmark decontamination, using synthetic benchmark items and copies with injected typos."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import documents, random_text, read_rows
from tripmosaic.llm import decontamination, queries
from tripmosaic.llm.decontamination import PieceIndex, normalize_text
from tripmosaic.llm.edit_distance import substring_edit_distance
from tripmosaic.sources.small import create_small_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: str, text: str) -> int:
    """Compute the substring edit distance by filling the dynamic programming table row by row."""
    code_points = np.array(list(map(ord, text)), dtype=int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str
) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("alphabet", ["ab", "abcdefg á\U0001f661"])
@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.3])
def test_fuzzy_search_matches_reference_edit_distance(alphabet, rate):
    rng = random.Random(1)

    def random_string(max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    patterns = [alphabet[0] * 3 + random_string(180) for _ in range(12)]
    edit_limits = [int(rate * len(pattern)) for pattern in patterns]
    texts = [
        random_string(padding)
        + apply_random_edits(pattern, rng.randint(0, 2 * limit + 1), rng, alphabet)
        + random_string(padding)
        for pattern, limit in zip(patterns, edit_limits, strict=True)
        for padding in (0, 3, 80)
    ]
    distances = {
        (t, p): reference_edit_distance(patterns[p], texts[t])
        for t, p in np.ndindex(len(texts), len(patterns))
    }
    assert all(
        substring_edit_distance(patterns[p], texts[t]) == distance
        for (t, p), distance in distances.items()
    )
    expected = [
        (t, p, distance)
        for (t, p), distance in distances.items()
        if distance <= edit_limits[p]
    ]
    assert (
        expected and list(PieceIndex(patterns, edit_limits).matches(texts)) == expected
    )


def test_sample_document_leak_counts_match_substring_search(spark, larger_data_dir):
    items = [
        normalize_text(text)
        for (text,) in read_rows(larger_data_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_rows(larger_data_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.n_items
        for row in queries.benchmark_leaks(spark, larger_data_dir).collect()
    } == expected


def test_edge_case_rows_and_edit_distance_threshold(spark, either_join):
    item = random_text(1).replace(" ", "_")[:100]
    other_item = random_text(2, 30)
    benchmark = create_small_df(
        spark,
        [(7, item), (8, item), (None, other_item), (9, None), (10, " "), (11, "Yes")],
        BENCHMARK_SCHEMA,
    )

    def item_with_typos(num_typos: int) -> str:
        return "".join(
            "#" if i % 9 == 4 and i < 9 * num_typos else char
            for i, char in enumerate(item)
        )

    cases = [
        (1, f"{random_text(3)} {item_with_typos(10)} {random_text(4)}", 1, 10),
        (2, f"{random_text(3)} {item_with_typos(11)} {random_text(4)}", 0, None),
        (
            3,
            random_text(5, 100_000)
            + other_item.upper().replace(" ", "\n  ")
            + item_with_typos(2),
            2,
            0,
        ),
        (4, item[:50], 0, None),
        (5, item[50:], 0, None),
        (6, "yes, but more", 0, None),
        (7, " YES ", 1, 0),
        (7, " YES ", 1, 0),
        (7, None, 0, None),
        (None, "", 0, None),
        (None, item, 1, 0),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    assert Counter(
        decontamination.contamination_report(docs, benchmark).collect()
    ) == Counter(
        (doc_id, n_items > 0, n_items, distance, int(doc_id == 6))
        for doc_id, _, n_items, distance in cases
    )
    clean_docs = decontamination.drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(
        case[:2] for case in cases if not case[2]
    )


def test_short_items_are_reported_as_quotes_at_word_boundaries(spark):
    benchmark = create_small_df(
        spark,
        [(1, "Who owns the zebra?"), (2, "red fox"), (3, random_text(1, 20))],
        BENCHMARK_SCHEMA,
    )
    cases = [
        ('We asked: "WHO owns\nthe zebra?" A red fox, a red fox.', False, 0, None, 2),
        ("a bored fox and red foxes", False, 0, None, 0),
        ("red foxes and a red fox", False, 0, None, 1),
        ("Red fox", True, 1, 0, 0),
        (f"red fox {random_text(1, 20)}", True, 1, 0, 1),
    ]
    docs = documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    report = decontamination.contamination_report(docs, benchmark)
    assert sorted(report.collect()) == [(n, *case[1:]) for n, case in enumerate(cases)]
    clean_docs = decontamination.drop_contaminated(docs, benchmark, quotes=True)
    assert [row.doc_id for row in clean_docs.collect()] == [1]


def test_finds_all_leaks_when_benchmark_is_split_into_blocks(spark):
    items = [(n, random_text(n, 20)) for n in range(9)]
    docs = documents(
        spark, [(100 + n, f"{random_text(50 + n)} {text}") for n, text in items]
    )
    leaks = decontamination.find_leaks(
        docs, create_small_df(spark, items, BENCHMARK_SCHEMA), block_chars=400
    )
    assert sorted(leaks.select("document.doc_id", "item_id").collect()) == [
        (100 + n, n) for n in range(9)
    ]


def test_empty_tables(spark):
    docs = documents(spark, [(1, random_text(1))])
    benchmark = create_small_df(spark, [(1, random_text(1))], BENCHMARK_SCHEMA)
    report = decontamination.contamination_report(docs, benchmark.limit(0))
    assert report.collect() == [(1, False, 0, None, 0)]
    assert (
        decontamination.contamination_report(docs.limit(0), benchmark).collect() == []
    )
