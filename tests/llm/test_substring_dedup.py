import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import documents, random_text, read_rows
from tripmosaic.llm import queries
from tripmosaic.llm.anchors import cut_into_pieces
from tripmosaic.llm.run_length_index import RunLengthIndex, build_suffix_array
from tripmosaic.llm.substring_dedup import remove_duplicate_substrings


def sliding_windows(data: bytes, window: int) -> list[bytes]:
    return [data[offset : offset + window] for offset in range(len(data) - window + 1)]


def reference_dedup(rows: list[tuple], window: int) -> Counter:
    """Compute the expected (doc_id, n_bytes, spans, kept) rows by brute-force counting of every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(substring)
        for _, data in texts
        for substring in sliding_windows(data, window)
    )
    expected = Counter()
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for offset, substring in enumerate(sliding_windows(data, window)):
            if counts[hash(substring)] > 1:
                removal_mask[offset : offset + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        expected[
            doc_id,
            len(data),
            tuple(match.span() for match in re.finditer(b"x+", removal_mask)),
            kept_bytes,
        ] += 1
    return expected


def run_dedup(docs, *args) -> Counter:
    return Counter(
        (doc_id, n_bytes, tuple(spans), kept_bytes)
        for doc_id, n_bytes, spans, kept_bytes in remove_duplicate_substrings(
            docs, *args
        ).collect()
    )


def build_index(texts: list[bytes], copy_counts: list[int]) -> RunLengthIndex:
    return RunLengthIndex(
        np.frombuffer(b"".join(texts), np.uint8),
        np.array(list(map(len, texts))),
        np.array(copy_counts),
    )


@pytest.mark.parametrize("alphabet", [b"\x00", b"\x00\xff", b"abcdefgh"])
def test_matching_statistics_are_the_longest_repeated_prefixes(alphabet):
    rng = random.Random(0)
    texts = [bytes(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(25)]
    copy_counts = [rng.choice([1, 1, 1, 2, 70]) for _ in texts]
    index = build_index(texts, copy_counts)
    substring_counts = Counter()
    symbols = index.symbols.tolist()
    assert build_suffix_array(index.symbols).tolist() == sorted(
        range(len(symbols)), key=lambda offset: symbols[offset:]
    )
    for text, n_copies in zip(texts, copy_counts, strict=True):
        substring_counts.update(
            [
                substring
                for size in range(1, 41)
                for substring in sliding_windows(text, size)
            ]
            * n_copies
        )
    expected = {
        (
            text_id,
            offset,
            sum(
                substring_counts[text[offset:end]] > 1
                for end in range(offset + 1, len(text) + 1)
            ),
        )
        for text_id, text in enumerate(texts)
        for offset in range(len(text))
    }
    assert {
        entry
        for step in index.matching_statistics()
        for entry in zip(*step, strict=True)
    } == expected


def test_runs_reconstruct_texts_and_duplicates_add_no_runs():
    texts = [random_text(n, 30).encode() for n in range(5)]
    index = build_index(texts, [1, 9, 1, 500, 2])
    assert len(index.heads) == len(build_index(texts, [1] * 5).heads)
    for text, row in zip(texts, index.end_rows, strict=True):
        reversed_bytes = []
        while symbol := index.heads[run := index.run_of(row)]:
            reversed_bytes.append(symbol - 1)
            row += index.targets[run] - index.first_rows[run]
        assert bytes(reversed_bytes[::-1]) == text


@pytest.mark.parametrize("window, anchor", [(200, 64), (200, 200), (12, 4), (1, 1)])
def test_each_window_is_in_one_piece_and_equal_windows_share_an_anchor(window, anchor):
    shared_text = random_text(0, 300).encode()
    texts = [
        b"",
        b"x" * window,
        shared_text,
        random_text(1, 15_000).encode() + shared_text,
        b"ab" * 400,
        shared_text[7:],
    ]
    batch = pa.record_batch(
        {"key": [bytes([n]) for n in range(6)], "copies": [1] * 6, "data": texts}
    )
    offsets_by_text = defaultdict(list)
    anchors_by_window = defaultdict(set)
    for piece in pa.Table.from_batches(
        cut_into_pieces([batch], window, anchor)
    ).to_pylist():
        (text_id,) = piece["key"]
        for offset in range(
            piece["start"], piece["start"] + piece["size"] - window + 1
        ):
            offsets_by_text[text_id].append(offset)
            anchors_by_window[texts[text_id][offset : offset + window]].add(
                piece["anchor"]
            )
    assert all(
        offsets_by_text[text_id] == list(range(len(text) - window + 1))
        for text_id, text in enumerate(texts)
    )
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_sample_documents_match_brute_force_reference(spark, larger_data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_dedup(
            read_rows(larger_data_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert sorted(
        queries.repeated_substrings(spark, larger_data_dir).collect()
    ) == sorted(expected)


def test_edge_case_rows(spark, either_join):
    passage = random_text(0, 300)
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 200),
        (4, "b" * 201),
        (5, f"<{passage[:199]}> ({passage[300:500]}) é{passage[600:798]}é"),
        (6, f"[{passage[:199]}] {{{passage[300:500]}}} ©{passage[600:798]}è"),
        (
            7,
            random_text(1, 40_000)
            + passage[900:]
            + random_text(2, 20_000)
            + passage[900:],
        ),
        (8, random_text(3)),
        (8, random_text(3)),
        (8, random_text(4)),
        (None, "spam " * 30_000 + random_text(5)),
    ]
    assert run_dedup(documents(spark, rows)) == reference_dedup(rows, 200)


def test_skewed_anchors_exceeding_shard_size_are_split_again(spark):
    rng = random.Random(0)
    base_text = random_text(0, 12)
    variants = (
        "".join(
            rng.choice("0123456789") if rng.random() < 0.08 else c for c in base_text
        )
        for _ in range(150)
    )
    rows = list(enumerate(variants))
    assert run_dedup(documents(spark, rows), 25, 400) == reference_dedup(rows, 25)


def test_empty_table(spark):
    assert not run_dedup(documents(spark, []))
