"""Detect the template shared by a large host's pages, using row aggregations that scale to any template size.

A ``path`` is a hash of the labels from the root to a term; for a text node it also includes their sibling
positions. A node's signature (``mark``) is its path, combined with its literal for a text node. A page's
``layout`` is a hash of the containers it shares with other pages, so page-specific elements do not affect it.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame

from tripmosaic.functions.expressions import exprs
from tripmosaic.llm.main_text import MIN_TEMPLATE_PAGES
from tripmosaic.llm.wrappers import PROSE_LABEL, TEXT, Term
from tripmosaic.operators.joins import lookup_join

# Layout id of a host that needs only one wrapper. All other layout ids are odd.
HOST_WIDE_LAYOUT = 0
# Sentinel literal for a text node whose value varies within a single page.
VARYING = -1


class PageNode(NamedTuple):
    """A term and its path in one page. ``is_box`` flags containers, meaning elements outside prose."""

    term: Term
    path: int
    literal: int
    is_box: bool

    @property
    def mark(self) -> int:
        return self.path ^ self.literal


def iter_page_nodes(
    term: Term, label_path: int = 0, indexed_path: int = 0, is_box: bool = True
) -> Iterator[PageNode]:
    """Yield a ``PageNode`` for each of a page's terms, in post-order."""
    if term.label == TEXT:
        yield PageNode(
            term, indexed_path, VARYING if term.literal is None else term.literal, False
        )
        return
    is_box = is_box and term.kind != PROSE_LABEL
    label_counts = Counter()
    for child in term.parts:
        label_counts[child.label] += 1
        child_indexed_path = _extend_path_hash(
            indexed_path, f"{child.label} {label_counts[child.label]}"
        )
        yield from iter_page_nodes(
            child,
            _extend_path_hash(label_path, child.label),
            child_indexed_path,
            is_box,
        )
    yield PageNode(term, label_path, 0, is_box)


def find_template_signatures(terms: DataFrame) -> DataFrame:
    """Return the ``host`` and ``mark`` of nodes that are identical on enough pages to count as template.

    The pages must not all be duplicates of the same article.
    """
    is_shared = (
        f"count(*) >= {MIN_TEMPLATE_PAGES} AND min(story) < max(story) "
        f"AND min(literal) = max(literal) AND min(literal) != {VARYING} AS is_shared"
    )
    paths = terms.groupBy("host", "path").agg(
        *exprs(is_shared, "min(literal) AS literal")
    )
    return paths.filter("is_shared").selectExpr("host", "path ^ literal AS mark")


def assign_page_layouts(terms: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each ``page`` with its ``layout`` and its ``marks`` found in the materialised ``signatures``."""
    nodes = terms.selectExpr("host", "page", "is_box", "path ^ literal AS mark")
    lookup = signatures.selectExpr("host", "mark", "true AS is_shared")
    layout = "xxhash64(array_sort(collect_set(mark) FILTER (WHERE is_shared AND is_box))) | 1 AS layout"
    marks = "collect_set(mark) FILTER (WHERE is_shared) AS marks"
    return (
        lookup_join(nodes, lookup, ["host", "mark"], signatures.count())
        .groupBy("page")
        .agg(*exprs(layout, marks))
    )


def prune_to_template(page: Term, signatures: set[int]) -> Term:
    """Remove, in place, the elements that occur on too few pages to contain any template content."""
    pruned_ids = {
        id(node.term)
        for node in iter_page_nodes(page)
        if node.term.label != TEXT and node.mark not in signatures
    }
    for term in page.walk():
        term.parts = [child for child in term.parts if id(child) not in pruned_ids]
    return page


def find_static_blocks(page: Term, signatures: set[int]) -> set[int]:
    """Return the indices of the page's blocks whose text is constant across the host."""
    return {
        block
        for node in iter_page_nodes(page)
        if node.mark in signatures
        for block in node.term.blocks
    }


def _extend_path_hash(path: int, name: str) -> int:
    return xxhash.xxh64_intdigest(name.encode(), path) >> 1
