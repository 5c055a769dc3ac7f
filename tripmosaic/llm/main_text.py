"""Select the wrapper slots that contain the article, using statistics from all pages of the host.

The article is the container whose slots hold the most non-link text that varies across pages. Template
text, link lists, reader comments and elements whose tag or name marks them as boilerplate are excluded
from it.
"""

import re
from dataclasses import dataclass

from tripmosaic.llm.html_tokens import HEADING_TAGS
from tripmosaic.llm.wrappers import GROUP, PROSE_LABEL, TEXT, Term

# Tags, and tokens in class, id or role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form button dialog".split())
COMMENT_WORDS = frozenset("comment comments reply replies responses discussion".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo "
    "copyright sidebar aside complementary widget related share social notice cookie cookies consent alert "
    "popup modal newsletter subscribe login ad ads advert adverts advertisement sponsor sponsored promo "
    "hidden".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Text that is identical on at least this many pages is template text, unless the pages are duplicates.
MIN_TEMPLATE_PAGES = 3
LINK_LIST_SHARE = 0.7
BYLINE_CHARS = 40
# Weights of template text and reader comments, relative to prose, when scoring article candidates.
TEMPLATE_WEIGHT, COMMENT_WEIGHT = 0.01, 0.05
# Score multiplier for a container that includes the headline.
HEADLINE_BONUS = 4


@dataclass(slots=True)
class _Region:
    """A term matched on this page, with its mean characters per page: raw (``chars``) and weighted (``weight``)."""

    term: Term
    parts: list["_Region"]
    chars: float
    tags: set[str]
    weight: float = 0.0
    is_furniture: bool = False
    is_comments: bool = False


def find_article_blocks(aligned_wrapper: Term) -> list[int]:
    """Return the indices of the article's blocks, given a wrapper aligned with the page."""
    page = _build_region(aligned_wrapper)
    if not page:
        return []
    _score_region(page, page.chars)
    article = _find_article_element(page) or _find_densest_region(page)
    _flag_inline_boilerplate(article)
    slots = _collect_text_regions(article, "")
    template_slots = [
        slot
        for slot, parent_tag in slots
        if _is_template(slot.term) and parent_tag not in ("h1", "th")
    ]
    # If most of the article is template text, the host's pages are versions of one article, so keep that text.
    excluded_ids = (
        {id(slot) for slot in template_slots}
        if 2 * sum(slot.chars for slot in template_slots) < article.chars
        else ()
    )
    blocks = sorted(
        block
        for slot, _ in slots
        if id(slot) not in excluded_ids
        for block in slot.term.blocks
    )
    return (
        blocks
        if "h1" in article.tags or not blocks
        else _find_preceding_headline(page, blocks[0]) + blocks
    )


def _build_region(term: Term, prose_pages: int = 0) -> _Region | None:
    """Build the region tree for a term, or return None if it matched no text on this page.

    Prose includes all of its slots, averaged over ``prose_pages``, so short articles are not penalised.
    """
    if term.label == TEXT:
        if not (term.blocks or prose_pages):
            return None
        return _Region(term, [], term.chars / (prose_pages or term.pages), set())
    if (
        term.kind == PROSE_LABEL
        and not prose_pages
        and any(part.blocks for part in term.walk())
    ):
        prose_pages = term.pages
    if parts := [
        region for part in term.parts if (region := _build_region(part, prose_pages))
    ]:
        tags = {term.tag}.union(*(part.tags for part in parts))
        return _Region(term, parts, sum(part.chars for part in parts), tags)
    return None


def _score_region(
    region: _Region, page_chars: float, in_article: bool = False
) -> float:
    term = region.term
    if term.label == TEXT:
        non_link_chars = region.chars * (1 - term.link_chars / term.chars)
        region.weight = non_link_chars * (TEMPLATE_WEIGHT if _is_template(term) else 1)
    elif _is_boilerplate(region, page_chars):
        region.is_furniture = True
    else:
        is_article = term.tag == "article"
        has_title = "h1" in region.tags
        region.is_comments = (
            in_article and is_article and not has_title or _is_comment_list(region)
        )
        child_weight = sum(
            _score_region(part, page_chars, in_article or is_article and has_title)
            for part in region.parts
        )
        region.weight = child_weight * (COMMENT_WEIGHT if region.is_comments else 1)
    return region.weight


def _is_template(term: Term) -> bool:
    return (
        term.is_fixed
        or term.literal is not None
        and term.story is None
        and term.pages >= MIN_TEMPLATE_PAGES
    )


def _is_boilerplate(region: _Region, page_chars: float) -> bool:
    """Check whether a region's tag or names mark it as boilerplate.

    Containers that enclose the article, such as a page-wide form or ``class="has-sidebar"``, are exempt.
    """
    tag, _, names = region.term.label.partition(".")
    name_tokens = (
        {token.lower() for token in NAME_TOKEN_PATTERN.findall(names)}
        if names and tag != "h1"
        else set()
    )
    if tag not in BOILERPLATE_TAGS and name_tokens.isdisjoint(BOILERPLATE_WORDS):
        return False
    # A header can have its own h1, and comments and teasers can be article elements, so ignore those tags.
    ignored_tag = (
        "h1"
        if tag == "header"
        else "article" if tag == "aside" or name_tokens & COMMENT_WORDS else None
    )
    return 2 * region.chars <= page_chars or region.tags.isdisjoint(
        {"h1", "main", "article"} - {ignored_tag}
    )


def _is_comment_list(region: _Region) -> bool:
    """Detect comments: repeated, untitled containers with a short text (the byline) and at least one other."""
    is_repeated_container = region.term.repeated and region.term.tag in (
        "div",
        "article",
    )
    if not is_repeated_container or region.tags & {"h1", "h2", "h3"}:
        return False
    lengths = [
        term.chars / term.occurrences
        for term in region.term.walk()
        if term.label == TEXT
    ]
    return len(lengths) > 1 and min(lengths) < BYLINE_CHARS


def _find_article_element(page: _Region) -> _Region | None:
    """Return the highest-weighted ``article`` element, preferring one with a headline and ignoring teasers."""
    candidates, stack = [], [page]
    while stack:
        region = stack.pop()
        if region.term.tag != "article":
            stack += [
                part
                for part in region.parts
                if "article" in part.tags and not part.is_furniture
            ]
        elif "h1" in region.tags or 4 * region.weight >= page.weight:
            candidates.append(region)
    return max(
        candidates,
        key=lambda region: ("h1" in region.tags, region.weight),
        default=None,
    )


def _find_densest_region(page: _Region) -> _Region:
    """Descend while one container dominates the weight, stopping before sibling prose or peers would be lost."""
    article = region = page
    while containers := [
        part for part in region.parts if part.weight and part.term.kind != PROSE_LABEL
    ]:
        best = max(containers, key=_candidate_score)
        siblings = [
            part
            for part in region.parts
            if part is not best and part.term.kind in (PROSE_LABEL, best.term.kind)
        ]
        sibling_weight = sum(
            slot.weight
            for part in siblings
            for slot, parent_tag in _collect_text_regions(part, "")
            if parent_tag != "h1"
        )
        sibling_has_title = region is not page and any(
            "h1" in part.tags for part in siblings
        )
        if (
            not best.parts
            or 3 * _candidate_score(best) < region.weight
            or sibling_weight > (0 if sibling_has_title else best.weight / 4)
        ):
            break
        region = best
        if region.term.occurrences < 1.5 * region.term.pages:
            article = region
    return article


def _flag_inline_boilerplate(article: _Region) -> None:
    """Flag likely ads and notices next to paragraphs: named divs of plain text, and divs above the title."""
    prose_regions = [part for part in article.parts if part.term.kind == PROSE_LABEL]
    if any("p" in prose.tags for prose in prose_regions):
        is_above_title = any("h1" in prose.tags for prose in prose_regions)
        for part in article.parts:
            is_above_title = is_above_title and "h1" not in part.tags
            is_named_plain_text = part.term.label != "div" and part.tags <= {
                "div",
                GROUP,
            }
            part.is_furniture |= part.term.tag == "div" and (
                is_above_title or is_named_plain_text
            )


def _candidate_score(box: _Region) -> float:
    return box.weight * (HEADLINE_BONUS if "h1" in box.tags else 1)


def _collect_text_regions(
    region: _Region, parent_tag: str, headline_only: bool = False
) -> list[tuple[_Region, str]]:
    """Return candidate article text regions with their parent tags. Headers contribute only their headline."""
    term = region.term
    if term.label == TEXT:
        is_link_list = (
            term.link_chars > LINK_LIST_SHARE * term.chars
            and parent_tag not in ("p", *HEADING_TAGS)
        )
        return (
            []
            if is_link_list or headline_only and parent_tag != "h1"
            else [(region, parent_tag)]
        )
    slots = []
    for part in region.parts:
        is_excluded = part.is_furniture or part.is_comments
        if not is_excluded or "h1" in part.tags and "header" in part.term.label.lower():
            slots += _collect_text_regions(
                part,
                parent_tag if term.label == GROUP else term.tag,
                headline_only or is_excluded,
            )
    return slots


def _find_preceding_headline(page: _Region, first_block: int) -> list[int]:
    headlines = (
        slot.term
        for slot, parent_tag in _collect_text_regions(page, "")
        if parent_tag == "h1"
    )
    blocks = (
        block for term in headlines if not _is_template(term) for block in term.blocks
    )
    return sorted(block for block in blocks if block < first_block)[-1:]
