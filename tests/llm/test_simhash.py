import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import documents, reachable_nodes, random_text, read_rows
from tripmosaic.llm import queries, simhash
from tripmosaic.llm.bit_planes import BitPlanes
from tripmosaic.sources.small import create_small_df

LONG_TEXT = random_text(1, 70_000)
EDGE_CASE_ROWS = [
    (9, LONG_TEXT),
    (4, LONG_TEXT.replace(" ", " changed ", 1)),
    (1, None),
    (2, ""),
    (3, " \t\x0b\x0c\r\n"),
    (5, "One"),
    (6, "oNE\ttwo"),
    (7, " one  TWO "),
    (8, "Één\xa0twee drie vier"),
    (10, "één\xa0twee drie vier"),
    (11, random_text(2)),
    (11, random_text(2)),
    (11, random_text(3)),
    (None, random_text(3)),
    (None, random_text(4)),
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius: int) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return reachable_nodes(fingerprints, edges)


def clustered_fingerprints(count: int) -> list[int]:
    """Return distinct signed fingerprints, each within a small Hamming distance of one of three centres."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flippable_bits = [63, *rng.sample(range(63), 21)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6)))
        for _ in range(count)
    )
    return sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_search_finds_exactly_the_pairs_within_the_radius(radius):
    fingerprints = np.array(clustered_fingerprints(200) * 2).view(np.uint64)
    rows = np.arange(len(fingerprints) - 1)
    ends = np.minimum(rows + 2 + rows * 7 % 300, len(fingerprints))
    expected = {
        (row, other)
        for row, end in zip(rows, ends, strict=True)
        for other in range(row + 1, end)
        if int(fingerprints[row] ^ fingerprints[other]).bit_count() <= radius
    }
    assert (
        expected
        and set(zip(*BitPlanes(fingerprints).within(rows, ends, radius), strict=True))
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = clustered_fingerprints(900)
    df = create_small_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_hamming_edges(df, radius=2, bucket_limit=16).collect()
    assert reachable_nodes(fingerprints, edges) == reference_components(fingerprints, 2)


def test_sample_documents_match_all_pairs_reference(spark, larger_data_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_rows(larger_data_dir, "documents", "doc_id", "text")
    }
    components = reference_components(fingerprints.values(), 2)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.simhash_groups(spark, larger_data_dir).collect()) == sorted(
        expected
    )


def test_edge_case_rows(spark, either_join):
    actual = simhash.group_near_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    canonical_ids = [4, 4, 1, 1, 1, 5, 6, 6, 8, 10, 11, 11, 11, 11, None]
    assert Counter(
        (row.document.doc_id, row.fingerprint % 2**64, row.keeper.doc_id)
        for row in actual
    ) == Counter(
        (doc_id, reference_fingerprint(text), canonical_id)
        for (doc_id, text), canonical_id in zip(
            EDGE_CASE_ROWS, canonical_ids, strict=True
        )
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [4, 1, 5, 6, 8, 10, 11, 11, None]
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
