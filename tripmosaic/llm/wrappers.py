"""Wrapper induction with union-free regular expressions over tags and text.

Based on Crescenzi, Mecca and Merialdo (2001). Each page starts as an expression that matches only itself.
Aligning two expressions produces one that matches both: differing texts become a slot, terms with differing
counts become a repeated group if they repeat consecutively, and any other term present on only one side
becomes optional. Terms are nested like the HTML elements.
"""

import json
import operator
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher

TEXT, LINK_TEXT, GROUP = "#text", "#link", "#group"
# The ``kind`` of a group whose children may occur in any order and any number of times.
PROSE_LABEL = "#prose"
MAX_REPEAT_UNIT_LENGTH = 4

PageCountCombiner = Callable[[int, int], int]


@dataclass(slots=True)
class Term:
    """A wrapper node (element, text or group) with its accumulated statistics.

    Terms with the same ``label`` can match, and ``kind`` distinguishes those that only share a tag.
    ``literal`` is the hash of a text if all its occurrences are identical, and None for a slot. Similarly,
    ``story`` identifies the pages containing the term if they are all duplicates of one page. ``blocks``
    holds the indices of the texts that the term matched on the current page, and ``is_fixed`` indicates
    that the host's other layouts contain exactly the same texts.
    """

    label: str
    kind: str
    parts: list["Term"]
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    story: int | None = None
    blocks: tuple[int, ...] = ()
    is_fixed: bool = field(default=False, kw_only=True)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(reversed(term.parts))

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.label == TEXT:
            inner = "#slot" if self.literal is None else "#literal"
        elif self.label != GROUP:
            inner = f"<{self.label}>{inner}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def generalise(
    left: Term, right: Term, count: PageCountCombiner = operator.add
) -> Term:
    """Return a term that matches everything either input matches.

    ``count`` combines the page counts; pass ``max`` when both terms come from the same pages.
    """
    is_unordered = PROSE_LABEL in (left.kind, right.kind)
    return Term(
        left.label,
        PROSE_LABEL if is_unordered else left.kind,
        (
            merge_unordered(left.parts + right.parts, count)
            if is_unordered
            else _align(left.parts, right.parts, count)
        ),
        left.optional or right.optional,
        left.repeated or right.repeated,
        count(left.pages, right.pages),
        left.occurrences + right.occurrences,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        left.literal if left.literal == right.literal else None,
        left.story if left.story == right.story else None,
        left.blocks + right.blocks,
    )


def merge_terms(terms: list[Term], count: PageCountCombiner = max) -> Term:
    """Merge terms into one that matches them all. By default they are assumed to come from the same pages."""
    if middle := len(terms) // 2:
        return generalise(
            merge_terms(terms[:middle], count),
            merge_terms(terms[middle:], count),
            count,
        )
    return terms[0]


def merge_unordered(terms: list[Term], count: PageCountCombiner = max) -> list[Term]:
    """Merge terms by label, making them optional if there is more than one label.

    When repeated, the result matches any sequence of the input terms.
    """
    terms_by_label = {}
    for term in terms:
        terms_by_label.setdefault(term.label, []).append(term)
    merged_terms = [
        merge_terms(terms_by_label[label], count) for label in sorted(terms_by_label)
    ]
    return _make_optional(merged_terms) if len(merged_terms) > 1 else merged_terms


def dumps(wrapper: Term) -> bytes:
    def encode_term(term: Term) -> list:
        return [getattr(term, name) for name in Term.__match_args__[:-1]]

    return zlib.compress(json.dumps(wrapper, default=encode_term).encode())


def loads(serialised: bytes) -> Term:
    def decode_term(label: str, kind: str, parts: list, *other_fields) -> Term:
        return Term(label, kind, [decode_term(*part) for part in parts], *other_fields)

    return decode_term(*json.loads(zlib.decompress(serialised)))


def _get_kinds(terms: list[Term]) -> list[str]:
    return [term.kind for term in terms]


def _make_optional(terms: list[Term]) -> list[Term]:
    return [term if term.optional else replace(term, optional=True) for term in terms]


def _align(left: list[Term], right: list[Term], count: PageCountCombiner) -> list[Term]:
    if _get_kinds(left) != _get_kinds(right):
        left, right = _collapse_tandem_repeats(left, right)
    return _align_by_criteria(left, right, count, ("kind", "label"))


def _align_by_criteria(
    left: list[Term],
    right: list[Term],
    count: PageCountCombiner,
    criteria: tuple[str, ...],
) -> list[Term]:
    """Align terms on the first criterion and the gaps on the next, making unmatched terms optional."""
    if not (left and right and criteria):
        return _make_optional(left + right)
    match_keys = [
        [getattr(term, criteria[0]) for term in side] for side in (left, right)
    ]
    if match_keys[0] == match_keys[1]:
        return [
            generalise(left_term, right_term, count)
            for left_term, right_term in zip(left, right, strict=True)
        ]
    aligned = []
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, *match_keys
    ).get_opcodes():
        remaining_criteria = criteria if opcode == "equal" else criteria[1:]
        aligned += _align_by_criteria(
            left[left_start:left_end],
            right[right_start:right_end],
            count,
            remaining_criteria,
        )
    return aligned


def _collapse_tandem_repeats(left: list[Term], right: list[Term]) -> list[list[Term]]:
    """Collapse tandem repeats on both sides for the kinds whose counts differ between the sides."""
    for unit_length in range(1, MAX_REPEAT_UNIT_LENGTH + 1):
        kinds_by_side = _get_kinds(left), _get_kinds(right)
        mismatched_kinds = {
            kind
            for kind, _ in Counter(kinds_by_side[0]).items()
            ^ Counter(kinds_by_side[1]).items()
        }
        repeat_units = {
            tuple(term.kind.split(" + ")) for term in left + right if term.repeated
        }
        for kinds in kinds_by_side:
            for pos in range(len(kinds) - 2 * unit_length + 1):
                unit = kinds[pos : pos + unit_length]
                if unit == kinds[
                    pos + unit_length : pos + 2 * unit_length
                ] and mismatched_kinds.issuperset(unit):
                    repeat_units.add(tuple(unit))
        if repeat_units := {unit for unit in repeat_units if len(unit) == unit_length}:
            left, right = _fold(left, repeat_units, unit_length), _fold(
                right, repeat_units, unit_length
            )
    return [left, right]


def _fold(
    terms: list[Term], repeat_units: set[tuple[str, ...]], unit_length: int
) -> list[Term]:
    kinds, collapsed, pos = _get_kinds(terms), [], 0
    while pos < len(terms):
        unit = kinds[pos : pos + unit_length]
        repetitions = []
        while tuple(unit) in repeat_units and kinds[pos : pos + unit_length] == unit:
            first_term = terms[pos]
            group = Term(
                GROUP,
                " + ".join(unit),
                terms[pos : pos + unit_length],
                False,
                True,
                first_term.pages,
                first_term.occurrences,
            )
            repetitions.append(group if unit_length > 1 else first_term)
            pos += unit_length
        collapsed.append(
            replace(merge_terms(repetitions), repeated=True)
            if repetitions
            else terms[pos]
        )
        pos += not repetitions
    return collapsed
