"""Parse possibly malformed HTML into a balanced expression tree of block elements and text."""

import heapq
import html
import re
import zlib
from collections.abc import Iterator
from itertools import groupby

from tripmosaic.llm.wrappers import (
    GROUP,
    LINK_TEXT,
    PROSE_LABEL,
    TEXT,
    Term,
    merge_unordered,
)

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Prose elements can appear in any order and number; container elements make up the page template.
PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    "p",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "blockquote",
    "pre",
    "figure",
}
CONTAINER_TAGS = frozenset(
    "address article aside button caption center details dialog div fieldset figcaption footer form "
    "header hgroup legend main menu nav section summary table td th tr".split()
)
# Templates use these tags for any purpose, so their kind also encodes their first child.
GENERIC_TAGS = frozenset({"div", "tr", "td"})
TABLE_TAGS = frozenset({"table", "caption", "tr", "th", "td", GROUP, TEXT})
BREAK_TAGS = frozenset({"br", "hr", "body", "html"})
# Elements whose content is not rendered as visible text.
IGNORED_TAGS = frozenset(
    "script style title noscript template textarea select iframe svg".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# As in browsers, deeper elements still separate blocks but add no nesting level.
MAX_DEPTH = 60

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
# A numeric character reference beyond the Unicode range. Python raises when parsing very long integers.
OVERSIZED_CHAR_REF = re.compile(r"&#\d{99,};?")
ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME = re.compile(r"[a-zA-Z][\w-]*")
# Numbers that identify an instance rather than part of the layout, as in id="comment-7" or class="post-1234".
ID_SUFFIX_PATTERNS = {
    "id": re.compile(r"(?<=[-_])\d+\b|\d{4,}"),
    "class": re.compile(r"(?<=[-_])\d{3,}\b"),
}
# Headings that identify a container as boilerplate rather than article content.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"\W*(?:\d+ |reader |leave a )?"
    r"(?:comments?|reply|replies|responses|related(?: \w+)?|advertisement)[\W\d]*",
    re.IGNORECASE,
)


def parse(page_html: str) -> tuple[Term, list[str]]:
    """Return the page's expression tree and text blocks, with entities decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    for text, is_end_tag, name, attributes in _tokens(page_html):
        if text:
            builder.add_text(text)
        if name == "a":
            builder.link_depth = (
                0
                if is_end_tag or "href" not in attributes.lower()
                else len(builder.open)
            )
        elif name in PROSE_TAGS or name in CONTAINER_TAGS:
            builder.end_block()
            if is_end_tag:
                builder.close(name)
            else:
                builder.start(name, attributes)
        elif name in BREAK_TAGS:
            builder.end_block()
    return builder.finish(), builder.blocks


def _tokens(page_html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, name, attributes)`` for each tag."""
    pos, unclosed_tags = 0, set()
    while tag := MARKUP_PATTERN.search(page_html, pos):
        slash, name, attributes = tag.groups("")
        name = name.lower()
        yield page_html[pos : tag.start()], bool(slash), name, attributes
        pos = tag.end()
        if (
            name in IGNORED_TAGS
            and not slash
            and not attributes.endswith("/")
            and name not in unclosed_tags
        ):
            if end_tag := re.compile(rf"</{name}\b", re.IGNORECASE).search(
                page_html, pos
            ):
                pos = end_tag.start()
            elif name in ("script", "style"):
                return
            else:
                unclosed_tags.add(name)
    yield page_html[pos:], False, "", ""


class _TreeBuilder:
    """Builds the tree from a stack of open elements (tag, label, children) and the current text block."""

    def __init__(self):
        self.open: list[tuple[str, str, list[Term]]] = [("body", "body", [])]
        self.blocks: list[str] = []
        self.headings: list[str] = []
        self.texts: list[str] = []
        self.link_chars = self.link_depth = 0

    def add_text(self, text: str) -> None:
        self.texts.append(html.unescape(OVERSIZED_CHAR_REF.sub("\ufffd", text)))
        if self.link_depth:
            self.link_chars += len(self.texts[-1].strip())

    def end_block(self) -> None:
        if self.texts and (block := " ".join("".join(self.texts).split())):
            link_chars = min(self.link_chars, len(block))
            term = Term(
                TEXT,
                LINK_TEXT if 2 * link_chars > len(block) else TEXT,
                [],
                chars=len(block),
                link_chars=link_chars,
            )
            term.literal, term.blocks = zlib.crc32(block.encode()), (len(self.blocks),)
            self.open[-1][2].append(term)
            self.blocks.append(block)
            if self.open[-1][0] in HEADING_TAGS:
                self._note_heading(block)
        self.texts, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        while (
            (top := self.open[-1][0]) == "p"
            or top in HEADING_TAGS
            or top in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_innermost()
        if len(self.open) < MAX_DEPTH:
            self.open.append(
                (tag, _build_label(tag, attributes) if attributes else tag, [])
            )

    def close(self, tag: str) -> None:
        if self.open[-1][0] == tag or any(tag == name for name, *_ in self.open):
            while self._close_innermost() != tag:
                pass

    def finish(self) -> Term:
        self.end_block()
        while len(self.open) > 1:
            self._close_innermost()
        # Duplicates of an article share their headings and longest blocks, regardless of surrounding ads.
        content_hash = zlib.crc32(
            "".join([*self.headings, *heapq.nlargest(2, self.blocks, key=len)]).encode()
        )
        page = _build_element(*self.open[0])
        for term in page.walk():
            term.story = content_hash
        return page

    def _note_heading(self, text: str) -> None:
        self.headings.append(text)
        tag, label, children = self.open[-2]
        if (
            tag in ("div", "section")
            and not children
            and BOILERPLATE_HEADING_PATTERN.fullmatch(text)
        ):
            self.open[-2] = tag, f"{label}.aside", children

    def _close_innermost(self) -> str:
        tag, label, children = self.open.pop()
        if children:
            self.open[-1][2].append(_build_element(tag, label, children))
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its class, id and role names."""
    names = set()
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            names.update(
                NAME.findall(
                    ID_SUFFIX_PATTERNS[name].sub("", value) if name != "role" else value
                )
            )
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "").lower()
        ):
            names.add("hidden")
    return ".".join([tag, *sorted(names)])


def _build_element(tag: str, label: str, children: list[Term]) -> Term:
    if tag not in PROSE_TAGS or len(children) > 1 or children[0].label != TEXT:
        runs = groupby(children, _is_prose)
        children = [
            term
            for is_prose, run in runs
            for term in ([_build_prose_group(list(run))] if is_prose else run)
        ]
    return Term(
        label,
        (
            f"{label}>{_classify_first_child(children[0])}"
            if tag in GENERIC_TAGS
            else label
        ),
        children,
    )


def _is_prose(term: Term) -> bool:
    """Return whether a term is prose. Tables must contain only plain text, which rules out layout tables."""
    if term.tag != "table":
        return term.tag in PROSE_TAGS
    return all(
        node.tag in TABLE_TAGS and node.kind != LINK_TEXT for node in term.walk()
    )


def _classify_first_child(child: Term) -> str:
    """Classify a container's first child as another container, a headline, links or text."""
    if child.label != GROUP:
        return child.kind
    if any(node.tag == "h1" for node in child.parts):
        return "h1"
    return (
        LINK_TEXT
        if sum(2 * node.link_chars - node.chars for node in child.walk()) > 0
        else TEXT
    )


def _build_prose_group(terms: list[Term]) -> Term:
    """Merge consecutive prose terms into one repeated group of optional parts, as prose has no fixed order."""
    return Term(GROUP, PROSE_LABEL, merge_unordered(terms), repeated=True)
