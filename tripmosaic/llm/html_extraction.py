"""Extract the main text of web pages with one inferred wrapper per host.

Each task first pre-aggregates pages with the same host and shape. A host's shapes are then aligned in a
three-level tree reduction, so no single task processes all of a large host and the merge order is
independent of the partitioning. Pages are not shuffled for this; they are joined to their host's wrapper
for extraction.

A host that exceeds the wrapper size limit gets one wrapper per layout instead, and its static text is
counted across all of its layouts. Wrappers are never truncated.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmosaic.llm.batches import split_by_bytes
from tripmosaic.llm.html_tokens import parse
from tripmosaic.llm.layouts import (
    HOST_WIDE_LAYOUT,
    find_static_blocks,
    assign_page_layouts,
    iter_page_nodes,
    find_template_signatures,
    prune_to_template,
)
from tripmosaic.llm.main_text import find_article_blocks
from tripmosaic.llm.url_filter import extract_host
from tripmosaic.llm.wrappers import Term, dumps, generalise, loads
from tripmosaic.operators.joins import broadcast_if_small, lookup_join
from tripmosaic.sources.scratch import materialise, scratch_scope

BRANCHES_BY_LEVEL = (1_024, 32, 1)
# A host whose wrapper exceeds this many terms is split by layout.
MAX_TERMS = 2_000
SHAPES_BETWEEN_COUNTS = 16
TERMS_PER_TASK = 200_000
BYTES_AT_ONCE = 2**22
# Number of serialised bytes that count as one row when estimating broadcast size.
BYTES_PER_ROW = 64
PARTIAL_SCHEMA = "host string, layout bigint, shape bigint, wrapper binary"
TERM_SCHEMA = "host string, page bigint, story bigint, path bigint, literal bigint, is_box boolean"
PAGE = "xxhash64(host, html) AS page"
UNSPLIT = (
    f"bigint({HOST_WIDE_LAYOUT}) AS layout",
    "CAST(NULL AS array<bigint>) AS marks",
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return a materialised table with a ``wrapper`` per ``host`` and ``layout``, inferred from all its pages.

    Deserialise a wrapper with ``wrappers.loads`` and print it to see its expression. A host that was split
    by layout also has rows with a null wrapper: one for ``HOST_WIDE_LAYOUT``, and one for each template
    signature (``mark``) that its pages share.
    """
    pages = _with_host(pages)
    with scratch_scope(pages.sparkSession) as persist:
        host_wrappers = persist(
            _infer_bounded_wrappers(pages.selectExpr("*", *UNSPLIT), MAX_TERMS)
        )
        if (split_hosts := _multi_layout_hosts(host_wrappers)) is None:
            return host_wrappers
        split_pages = pages.join(split_hosts, "host", "semi")
        terms = materialise(_extract_terms(split_pages))
        signatures = persist(find_template_signatures(terms))
        layout_wrappers = persist(
            _infer_bounded_wrappers(_with_layout(split_pages, terms, signatures), None)
        )
        return host_wrappers.union(layout_wrappers).unionByName(
            signatures, allowMissingColumns=True
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` (one block per line) and ``n_chars`` for every row.

    ``wrappers`` may come from an earlier crawl; by default they are inferred from ``pages``. Content not
    covered by a wrapper, including an entire unseen host, is classified from the page alone. Null html
    yields empty text, pages without a host share one wrapper, duplicate rows are preserved, and other
    columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    pages = _with_host(pages)
    if (split_hosts := _multi_layout_hosts(wrappers)) is None:
        return _apply_wrappers(pages.selectExpr("*", *UNSPLIT), wrappers, ["host"])
    unsplit_pages, split_pages = (
        pages.join(split_hosts, "host", how) for how in ("anti", "semi")
    )
    layout_pages = _with_layout(
        split_pages, _extract_terms(split_pages), wrappers.filter("mark IS NOT NULL")
    )
    all_pages = unsplit_pages.selectExpr("*", *UNSPLIT).unionByName(layout_pages)
    return _apply_wrappers(
        all_pages, wrappers.filter("wrapper IS NOT NULL"), ["host", "layout"]
    )


def _infer_bounded_wrappers(pages: DataFrame, max_terms: int | None) -> DataFrame:
    """Infer a ``wrapper`` per host and layout, or null where it exceeds ``max_terms``."""
    partials = pages.select("host", "layout", "marks", "html").mapInArrow(
        _merge_equal_shapes, PARTIAL_SCHEMA
    )
    align = partial(_align_branches, max_terms=max_terms)
    keys = ("host", "layout", "branch")
    for n_branches in BRANCHES_BY_LEVEL:
        partitioned = partials.selectExpr(
            "*", f"pmod(shape, {n_branches}) AS branch"
        ).repartition(*keys)
        partials = partitioned.sortWithinPartitions(*keys, "shape").mapInArrow(
            align, PARTIAL_SCHEMA
        )
    return partials.selectExpr(
        "host", "layout", "nullif(wrapper, X'') AS wrapper", "bigint(NULL) AS mark"
    )


def _multi_layout_hosts(wrappers: DataFrame) -> DataFrame | None:
    """Return the hosts that were split by layout, broadcast if small, or None if there are none."""
    hosts = wrappers.filter("wrapper IS NULL").select("host").distinct()
    return broadcast_if_small(hosts, count) if (count := hosts.count()) else None


def _extract_terms(pages: DataFrame) -> DataFrame:
    return pages.selectExpr("host", PAGE, "html").mapInArrow(_list_terms, TERM_SCHEMA)


def _with_layout(
    pages: DataFrame, terms: DataFrame, signatures: DataFrame
) -> DataFrame:
    layouts = materialise(assign_page_layouts(terms, signatures))
    n_rows = _estimate_broadcast_rows(layouts, "8 * size(marks)")
    return lookup_join(
        pages.selectExpr("*", PAGE), layouts, ["page"], n_rows, salt_by="page_id, url"
    ).drop("page")


def _apply_wrappers(
    pages: DataFrame, wrappers: DataFrame, join_keys: list[str]
) -> DataFrame:
    n_rows = _estimate_broadcast_rows(wrappers, "length(wrapper)")
    joined = lookup_join(
        pages,
        wrappers.select(*join_keys, "wrapper"),
        join_keys,
        n_rows,
        salt_by="page_id, url",
    )
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    return joined.mapInArrow(_extract, schema).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def _estimate_broadcast_rows(table: DataFrame, row_bytes_expr: str) -> int:
    return table.selectExpr(
        f"coalesce(sum({row_bytes_expr} DIV {BYTES_PER_ROW} + 1), 0)"
    ).first()[0]


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        F.expr("coalesce(html, '') AS html"),
    )


def _serialize_wrappers(
    partials: Iterable[tuple[tuple[str, int, int], Term | None]],
) -> Iterator[pa.RecordBatch]:
    """Serialise wrappers to Arrow batches, encoding an oversized wrapper (None) as empty bytes."""
    for rows in batched(
        ((*key, dumps(wrapper) if wrapper else b"") for key, wrapper in partials), 1_000
    ):
        columns = list(map(pa.array, zip(*rows, strict=True)))
        yield pa.record_batch(columns, ["host", "layout", "shape", "wrapper"])


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield rows as tuples. Pass the largest column last, as batches are split by its size in bytes."""
    for batch in split_by_bytes(batches, columns[-1], BYTES_AT_ONCE):
        yield from zip(*(batch[column].to_pylist() for column in columns), strict=True)


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parse_terms(html: str) -> set[tuple]:
        return {
            (node.term.story, node.path, node.literal, node.is_box)
            for node in iter_page_nodes(parse(html)[0])
        }

    terms = (
        (*key, *term)
        for *key, html in _rows(batches, "host", "page", "html")
        for term in parse_terms(html)
    )
    for rows in batched(terms, 10_000):
        columns = list(map(pa.array, zip(*rows, strict=True)))
        yield pa.record_batch(
            columns, ["host", "page", "story", "path", "literal", "is_box"]
        )


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials, n_terms = {}, 0
    for host, layout, signatures, html in _rows(
        batches, "host", "layout", "marks", "html"
    ):
        page, shape_tokens = parse(html)[0], []
        if layout != HOST_WIDE_LAYOUT:
            page = prune_to_template(page, set(signatures))
        for term in page.walk():
            term.blocks = ()
            shape_tokens.append(f"{term.kind} {len(term.parts)}")
        key = (
            host,
            layout,
            xxhash.xxh64_intdigest("\n".join(shape_tokens).encode()) >> 1,
        )
        if key in partials:
            partials[key] = generalise(partials[key], page)
        else:
            partials[key], n_terms = page, n_terms + len(shape_tokens)
        if n_terms > TERMS_PER_TASK:
            yield from _serialize_wrappers(partials.items())
            partials, n_terms = {}, 0
    yield from _serialize_wrappers(partials.items())


def _align_branches(
    batches: Iterator[pa.RecordBatch], max_terms: int | None
) -> Iterator[pa.RecordBatch]:
    branches = groupby(
        _rows(batches, "host", "layout", "branch", "shape", "wrapper"),
        itemgetter(0, 1, 2),
    )
    return _serialize_wrappers(
        (key, _align_branch(rows, max_terms)) for key, rows in branches
    )


def _align_branch(rows: Iterator[tuple], max_terms: int | None) -> Term | None:
    """Merge a branch into one wrapper, or return None if it or a partial result exceeds ``max_terms``."""

    def merge(left: Term | None, right: Term | None) -> Term | None:
        return left and right and generalise(left, right)

    shapes = (
        reduce(
            merge,
            (
                loads(serialised) if serialised else None
                for *_, serialised in shape_rows
            ),
        )
        for _, shape_rows in groupby(rows, itemgetter(3))
    )
    acc = []
    for chunk in batched(shapes, SHAPES_BETWEEN_COUNTS):
        wrapper = reduce(merge, [*acc, *chunk])
        if wrapper is None or max_terms and sum(1 for _ in wrapper.walk()) > max_terms:
            return None
        acc = [wrapper]
    return acc[0]


def _extract_article(
    html: str, wrapper: Term | None, signatures: list[int] | None
) -> str:
    page, blocks = parse(html)
    matched = generalise(wrapper, page) if wrapper else page
    if signatures and (static_blocks := find_static_blocks(page, set(signatures))):
        for term in matched.walk():
            term.is_fixed = bool(term.blocks) and static_blocks.issuperset(term.blocks)
    return "\n".join(blocks[index] for index in find_article_blocks(matched))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches, "html", BYTES_AT_ONCE):
        batch = batch.sort_by([("host", "ascending"), ("layout", "ascending")])
        texts = []
        for serialised, rows in groupby(
            _rows([batch], "wrapper", "marks", "html"), itemgetter(0)
        ):
            wrapper = serialised and loads(serialised)
            texts += [
                _extract_article(html, wrapper, signatures)
                for _, signatures, html in rows
            ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
