"""Detect documents that contain an exact or approximate match of a benchmark item.

Uses pigeonhole filtering: an item with up to ``k`` allowed edits is split into ``k + 1`` pieces, at least
one of which must match exactly. One Aho-Corasick automaton finds the exact hits of all pieces, and Myers'
edit distance verifies them. The benchmark is broadcast in blocks of bounded size, so the search does not
shuffle the documents.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.functions.expressions import exprs
from tripmosaic.llm.batches import split_by_bytes, expand_ranges, small_arrow_batches
from tripmosaic.llm.corpus import DOCUMENT_KEY, TEXT_OR_EMPTY, drop_rejected
from tripmosaic.llm.edit_distance import (
    substring_edit_distance,
    substring_edit_distances,
)
from tripmosaic.operators.joins import lookup_join
from tripmosaic.sources.scratch import materialise, temporary_copy
from tripmosaic.sources.small import collect_bounded_rows

ERROR_RATE = 0.1
SHORT_ITEM_CHARS = 30
BLOCK_CHARS = 2_000_000

WORD_BITS = 64
# Alphabet size for the prefilter. Code point collisions can only lower a distance, so no match is lost.
SYMBOLS = 128
MAX_BATCH_BYTES = 2**21
MAX_BATCH_HITS = 2**14
INSIDE_WORD = re.compile(r"(?<=\w)\w")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    short_item_chars: int = SHORT_ITEM_CHARS,
    block_chars: int = BLOCK_CHARS,
    quotes: bool = False,
) -> DataFrame:
    """Return ``document``, ``item_id`` and edit ``distance`` for each item that matches a substring of a text.

    Texts and items are case-folded and their whitespace is collapsed before comparison. An item of n
    characters allows up to ``floor(error_rate * n)`` edits. Items shorter than ``short_item_chars`` would
    occur by chance, so they must equal the entire text. Null and blank items and texts never match.
    Duplicate items are reported once, under their smallest id.

    If ``quotes`` is set, short items that appear verbatim between word boundaries in a longer text are
    also returned, with a null ``distance``.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("The error rate must be at least 0 and below 0.5")
    texts = docs.selectExpr(DOCUMENT_KEY, TEXT_OR_EMPTY)
    unique_items = (
        benchmark.filter("text != ''")
        .groupBy("text")
        .agg(F.expr("bigint(min(item_id)) AS item_id"))
    )
    schema = (
        f"{texts.select('document').schema.toDDL()}, item_id bigint, distance bigint"
    )
    search = partial(
        _search, error_rate=error_rate, short_item_chars=short_item_chars, quotes=quotes
    )
    match_dfs = []
    with temporary_copy(unique_items) as items, small_arrow_batches(docs.sparkSession):
        num_blocks = max(
            1,
            math.ceil(
                (items.selectExpr("sum(length(text))").first()[0] or 0) / block_chars
            ),
        )
        for block in range(num_blocks):
            rows = collect_bounded_rows(
                items.filter(f"pmod(xxhash64(text), {num_blocks}) = {block}"),
                "A benchmark block",
            )
            broadcast_items = docs.sparkSession.sparkContext.broadcast(
                [(row.item_id, row.text) for row in rows]
            )
            match_dfs.append(
                materialise(
                    texts.mapInArrow(partial(search, items=broadcast_items), schema)
                )
            )
            broadcast_items.destroy()
    return reduce(DataFrame.union, match_dfs)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``min_distance`` for each input row.

    ``n_items`` counts the matched benchmark items; ``min_distance`` is null if there are none.
    ``n_short_quotes`` separately counts the short items quoted in the text, which may be coincidental.
    Duplicate rows are preserved, and other columns are ignored.
    """
    count_expr = (
        "count(DISTINCT struct(item_id)) FILTER (WHERE distance {}) AS {}".format
    )
    agg_exprs = (
        count_expr("IS NOT NULL", "n_items"),
        count_expr("IS NULL", "n_quotes"),
        "min(distance) AS min_distance",
    )
    leaks = find_leaks(docs, benchmark, error_rate, quotes=True)
    leak_stats = leaks.groupBy("document").agg(*exprs(*agg_exprs))
    return lookup_join(
        docs.selectExpr(DOCUMENT_KEY), leak_stats, ["document"], leaks.count()
    ).selectExpr(
        "document.doc_id",
        "min_distance IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "min_distance",
        "coalesce(n_quotes, 0) AS n_short_quotes",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    quotes: bool = False,
) -> DataFrame:
    """Drop rows that match a benchmark item or, if ``quotes`` is set, quote a short one. Keeps all columns."""
    return drop_rejected(docs, find_leaks(docs, benchmark, error_rate, quotes=quotes))


def normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())


class PieceIndex:
    """Index for approximate multi-pattern search, with a maximum edit distance per pattern.

    Adjacent pieces are combined into groups that fit in a machine word. In a true match, some group of g
    pieces has fewer than g errors and therefore contains an exact piece. A vectorised prefilter checks
    each hit against its group, and only the few that pass are verified against the full pattern.
    """

    def __init__(self, patterns: Sequence[str], max_edits: Sequence[int]):
        self.patterns, self.budgets = patterns, max_edits
        groups, postings = [], {}
        for pattern_id, (pattern, edit_limit) in enumerate(
            zip(patterns, max_edits, strict=True)
        ):
            bounds = [
                len(pattern) * piece // (edit_limit + 1)
                for piece in range(edit_limit + 2)
            ]
            pieces_per_group = max(
                1, WORD_BITS // math.ceil(len(pattern) / (edit_limit + 1))
            )
            for pieces in np.array_split(
                range(edit_limit + 1), math.ceil((edit_limit + 1) / pieces_per_group)
            ):
                start = bounds[pieces[0]]
                end = bounds[pieces[-1] + 1]
                for piece in pieces:
                    posting = len(groups), bounds[piece + 1] - start
                    postings.setdefault(
                        pattern[bounds[piece] : bounds[piece + 1]], []
                    ).append(posting)
                groups.append(
                    (pattern_id, start, min(end - start, WORD_BITS), len(pieces) - 1)
                )

        self.owner, self.offset, self.length, self.errors = np.array(groups).T
        self.occurs = np.zeros((len(groups), SYMBOLS), dtype=np.uint64)
        for masks, (pattern_id, start, length, _) in zip(
            self.occurs, groups, strict=True
        ):
            bits = np.uint64(1) << np.arange(length, dtype=np.uint64)
            np.bitwise_or.at(
                masks,
                _encode_symbols(patterns[pattern_id][start : start + length]),
                bits,
            )
        self.use_counts = np.array(
            [len(posting_list) for posting_list in postings.values()]
        )
        self.first_uses = np.cumsum(self.use_counts) - self.use_counts
        self.uses = np.array(list(chain.from_iterable(postings.values())))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()

    def matches(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, pattern index, edit distance) for each match."""
        joined = "".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        candidates = set()
        for ends, pattern_ids, starts in self._promising_hits(joined):
            rows = np.searchsorted(offsets, ends, side="right") - 1
            candidates.update(
                zip(
                    rows.tolist(),
                    pattern_ids.tolist(),
                    (starts - offsets[rows]).tolist(),
                    strict=True,
                )
            )
        for (row, pattern_id), hits in groupby(sorted(candidates), itemgetter(0, 1)):
            distance = self._distance(
                pattern_id, texts[row], [start for *_, start in hits]
            )
            if distance <= self.budgets[pattern_id]:
                yield row, pattern_id, distance

    def _promising_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the end offsets, pattern indices and implied pattern starts of hits that pass the prefilter."""
        hits = np.fromiter(
            chain.from_iterable(self.automaton.iter(text)), np.int64
        ).reshape(-1, 2)
        symbols = _encode_symbols(text)
        chunk_ids = np.cumsum(self.use_counts[hits[:, 1]]) // MAX_BATCH_HITS
        for chunk in filter(
            len, np.split(hits, np.flatnonzero(np.diff(chunk_ids)) + 1)
        ):
            hit_idx, posting_idx = expand_ranges(
                self.first_uses[chunk[:, 1]], self.use_counts[chunk[:, 1]]
            )
            ends, (groups, piece_ends) = chunk[hit_idx, 0], self.uses[posting_idx].T
            starts = ends + 1 - piece_ends
            lengths = self.length[groups]
            errors = self.errors[groups]
            width = (lengths + 2 * errors).max()
            passed = (
                substring_edit_distances(
                    self.occurs, groups, lengths, symbols, starts - errors, width
                )
                <= errors
            )
            yield ends[passed], self.owner[groups[passed]], (
                starts - self.offset[groups]
            )[passed]

    def _distance(self, pattern_id: int, text: str, starts: list[int]) -> int:
        pattern = self.patterns[pattern_id]
        edit_limit = self.budgets[pattern_id]
        windows = []
        for start in starts:
            if not windows or start - edit_limit > windows[-1][1]:
                windows.append([max(start - edit_limit, 0), 0])
            windows[-1][1] = start + len(pattern) + edit_limit
        return min(
            substring_edit_distance(pattern, text[start:end]) for start, end in windows
        )


def _encode_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % SYMBOLS).astype(np.uint8)


def _find_quotes(
    texts: Sequence[str], short_items: ahocorasick.Automaton
) -> Iterator[tuple[int, int, None]]:
    """Yield (text index, item index, None) for short items found in a longer text without splitting a word."""
    for row, text in enumerate(texts):
        quoted_ids = set()
        for last_pos, (length, pattern_ids) in short_items.iter(text):
            span = last_pos + 1 - length, last_pos + 1
            if length < len(text) and not any(
                INSIDE_WORD.match(text, pos) for pos in span
            ):
                quoted_ids.update(pattern_ids)
        yield from ((row, pattern_id, None) for pattern_id in sorted(quoted_ids))


def _search(
    batches: Iterator[pa.RecordBatch],
    items: Broadcast,
    error_rate: float,
    short_item_chars: int,
    quotes: bool,
) -> Iterator[pa.RecordBatch]:
    entries, short_items = [], ahocorasick.Automaton()
    for item_id, text in items.value:
        if not (item := normalize_text(text)):
            continue
        if len(item) < short_item_chars:
            length, pattern_ids = short_items.get(item, (len(item), ()))
            short_items.add_word(item, (length, (*pattern_ids, len(entries))))
            # Normalised text has no newlines, so they can anchor the item to the start and end of the text.
            entries.append((item_id, f"\n{item}\n", 0))
        else:
            entries.append((item_id, item, int(error_rate * len(item))))
    if not entries:
        return
    short_items.make_automaton()
    item_ids, patterns, max_edits = zip(*entries, strict=True)
    index = PieceIndex(patterns, max_edits)
    item_ids = pa.array(item_ids, pa.int64())
    for batch in split_by_bytes(batches, "text", MAX_BATCH_BYTES):
        texts = [normalize_text(text) for text in batch["text"].to_pylist()]
        matches = list(index.matches([f"\n{text}\n" for text in texts]))
        if quotes and len(short_items):
            matches += _find_quotes(texts, short_items)
        if matches:
            rows, pattern_ids, distances = (
                pa.array(column, pa.int64()) for column in zip(*matches, strict=True)
            )
            columns = [
                batch["document"].take(rows),
                item_ids.take(pattern_ids),
                distances,
            ]
            yield pa.record_batch(columns, ["document", "item_id", "distance"])
