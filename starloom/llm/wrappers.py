"""Wrapper induction: infer a union-free regular expression for pages that share a template.

The initial wrapper is built from one page and generalised by aligning it with others (Crescenzi,
Mecca and Merialdo, VLDB 2001). A text mismatch becomes a data slot. A tag mismatch becomes a
repeated group if the extra terms repeat their neighbours, and an optional term otherwise.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh32_intdigest, xxh64_intdigest

from starloom.llm.markup import (
    NUMBER_MARK,
    OPEN,
    TEXT,
    limit_depth,
    get_tag_name,
    tokens,
)

PAGE_LABEL, TEXT_LABEL, PROSE_LABEL = "page", "#text", "(prose)"

# Prose elements can appear in any order and number, so they form one repeated group of optionals.
_PROSE_LABELS = frozenset(
    [TEXT_LABEL, *"blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split()]
)
# Like numbered labels, these tags are too generic for a short run to count as a repetition.
_LAYOUT_TAGS = frozenset("div section table td tr".split())
_MAX_CONSECUTIVE_LAYOUT_TAGS = 8
# Alignment takes quadratic time, so longer sibling lists in a page are treated as unordered.
_MAX_SIBLINGS = 64
# Wrappers above these limits are slow to align, so the host gets an additional wrapper instead.
MOST_TERMS, _MOST_HOST_SIBLINGS = 2000, 128
_MAX_TANDEM_REPEAT_WIDTH = 4


class Term(NamedTuple):
    """A wrapper node: an element with child ``parts``, a text node, or a group of parts.

    Group labels are enclosed in parentheses. Counts are summed over all occurrences. ``literal`` is
    the hash of the text common to all occurrences; a text node where it is None is a data slot.
    ``blocks`` holds the indices of the text blocks matched in the current page, and is None if the
    term does not occur in that page.
    """

    label: str
    parts: tuple[Term, ...]
    optional: bool
    repeated: bool
    visits: int
    chars: int
    link_chars: int
    literal: int | None
    blocks: tuple[int, ...] | None

    @property
    def is_group(self) -> bool:
        """Whether the term is a group of parts with no enclosing tag."""
        return self.label[0] == "("

    def walk(self) -> Iterator[Term]:
        """Yield this term and all its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.parts)

    def pattern(self) -> str:
        """Return the expression in compact notation, such as ``ul[li[(#text?)+]+]``."""
        inner = " ".join([part.pattern() for part in self.parts])
        body = (
            f"({inner})"
            if self.is_group
            else f"{self.label}[{inner}]" if inner else self.label
        )
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to JSON, omitting the page-specific ``blocks``."""

    def to_list(term: Term) -> list:
        return [term.label, [to_list(part) for part in term.parts], *term[2:-1]]

    return json.dumps(to_list(wrapper), separators=(",", ":"))


def loads(text: str) -> Term:
    """Deserialize a wrapper from the JSON produced by ``dumps``."""

    def build_term(label: str, parts: list, *fields: int | None) -> Term:
        return Term(label, tuple(build_term(*part) for part in parts), *fields, None)

    return build_term(*json.loads(text))


def read_page(html: str, numbered: bool = True) -> tuple[Term, list[str]]:
    """Parse a page into its wrapper and text blocks, recording block indices if ``numbered``."""
    texts, open_elements = [], [(PAGE_LABEL, [])]
    for kind, value, link_chars in limit_depth(tokens(html)):
        if kind == OPEN:
            open_elements.append((value, []))
            continue
        if kind == TEXT:
            digest = xxh32_intdigest(value.encode())
            blocks = (len(texts),) if numbered else ()
            term = Term(
                TEXT_LABEL, (), True, False, 1, len(value), link_chars, digest, blocks
            )
            texts.append(value)
        else:
            label, children = open_elements.pop()
            term = _build_parent_term(label, children, _fold_repetitions(children))
        open_elements[-1][1].append(term)
    label, children = open_elements.pop()
    return _build_parent_term(label, children, _fold_repetitions(children)), texts


def generalise(a: Term, b: Term) -> Term:
    """Merge two terms with the same label into one that matches everything either matches."""
    if not a.parts and not b.parts:
        parts = ()
    elif [part.label for part in a.parts] == [part.label for part in b.parts]:
        parts = tuple(map(generalise, a.parts, b.parts))
    elif a.is_group:
        parts = _build_optional_members([*a.parts, *b.parts])
    else:
        merged = _resolve_mismatches(_align(a.parts, b.parts))
        parts = tuple(_limit_siblings(merged, _MOST_HOST_SIBLINGS + _MAX_SIBLINGS))
    return Term(
        a.label,
        parts,
        a.optional or b.optional,
        a.repeated or b.repeated,
        a.visits + b.visits,
        a.chars + b.chars,
        a.link_chars + b.link_chars,
        a.literal if a.literal == b.literal else None,
        b.blocks if a.blocks is None else a.blocks + (b.blocks or ()),
    )


def infer_wrapper(pages: Iterable[Term]) -> Term:
    """Infer a wrapper that matches all ``pages``. At least one page is required."""
    return reduce(generalise, pages)


def exceeds_growth_limit(candidate: Term, wrapper: Term) -> bool:
    """Return whether the candidate's term or sibling count tops both the limit and ``wrapper``'s."""
    new_sizes, old_sizes = (
        [len(term.parts) for term in root.walk()] for root in (candidate, wrapper)
    )
    return len(new_sizes) > max(MOST_TERMS, len(old_sizes)) or max(new_sizes) > max(
        _MOST_HOST_SIBLINGS, *old_sizes
    )


def hash_page_shape(page: Term) -> int:
    """Hash the structure of a page, ignoring text content and repetition counts."""
    return xxh64_intdigest(page.pattern().encode()) >> 1


def hash_label_paths(wrapper: Term) -> list[int]:
    """Return a hash for each distinct label path from the page root to a term."""
    paths, stack = set(), [(wrapper, 0)]
    while stack:
        term, path = stack.pop()
        if not term.is_group:
            paths.add(path := xxh64_intdigest(term.label.encode(), path) >> 1)
        stack += [(part, path) for part in term.parts]
    return sorted(paths)


def _build_parent_term(
    label: str, children: Sequence[Term], parts: Sequence[Term], repeated: bool = False
) -> Term:
    """Build one occurrence of an element or group whose ``parts`` generalise its ``children``."""
    chars = link_chars = literal = 0
    for term in children:
        chars = chars + term.chars
        link_chars = link_chars + term.link_chars
        literal = (
            None if literal is None or term.literal is None else literal + term.literal
        )
    return Term(label, tuple(parts), False, repeated, 1, chars, link_chars, literal, ())


def _group(label: str, children: Sequence[Term]) -> Term:
    return _build_parent_term(
        label, children, _build_optional_members(children), repeated=True
    )


def _generalise_all(terms: Sequence[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return generalise(_generalise_all(terms[:mid]), _generalise_all(terms[mid:]))


def _build_optional_members(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Build one optional term per label. As a repeated group, they match ``terms`` in any order."""
    by_label = defaultdict(list)
    for term in terms:
        by_label[term.label].append(term)
    return tuple(
        _generalise_all(by_label[label])._replace(optional=True)
        for label in sorted(by_label)
    )


def _group_runs(
    terms: Sequence[Term], label: str, member_labels: Collection[str]
) -> list[Term]:
    """Wrap each run of terms whose labels are in ``member_labels`` in a repeated group."""
    grouped = []
    for is_member, run in groupby(terms, lambda term: term.label in member_labels):
        grouped += [_group(label, list(run))] if is_member else run
    return grouped


def _fold_repetitions(terms: list[Term]) -> list[Term]:
    """Collapse repetitions among the sibling terms of a single page."""
    if len(terms) == 1 and terms[0].label == TEXT_LABEL:
        return [Term(PROSE_LABEL, (terms[0],), False, True, *terms[0][4:-1], ())]
    collapsed = []
    labels = {term.label for term in terms}
    prose_labels = {
        label
        for label in labels
        if label in _PROSE_LABELS or get_tag_name(label) in _PROSE_LABELS
    }
    for label, run in groupby(
        _group_runs(terms, PROSE_LABEL, prose_labels), lambda term: term.label
    ):
        run, is_generic = list(run), label in _LAYOUT_TAGS or NUMBER_MARK in label
        all_similar = (
            len(run) > 1
            and not is_generic
            and all(is_similar(run[0], term) for term in run)
        )
        is_repetition = all_similar or len(run) > _MAX_CONSECUTIVE_LAYOUT_TAGS
        collapsed += (
            [_generalise_all(run)._replace(repeated=True)] if is_repetition else run
        )
    return _limit_siblings(collapsed, _MAX_SIBLINGS)


def _limit_siblings(terms: list[Term], max_siblings: int) -> list[Term]:
    return terms if len(terms) <= max_siblings else [_group("(any)", terms)]


def _inner_labels(term: Term) -> set[str]:
    ungrouped = (part.parts if part.is_group else [part] for part in term.parts)
    return {child.label for members in ungrouped for child in members}


def _similarity(a: Term, b: Term) -> float:
    """Score two terms from 0 to 1 by child-label Jaccard similarity and link density agreement."""
    labels_a = _inner_labels(a)
    labels_b = _inner_labels(b)
    jaccard = (
        len(labels_a & labels_b) / len(labels_a | labels_b)
        if labels_a or labels_b
        else 1
    )
    return jaccard * (
        1 - abs(a.link_chars / (a.chars or 1) - b.link_chars / (b.chars or 1))
    )


def is_similar(a: Term, b: Term) -> bool:
    """Return whether two terms could be occurrences of the same template element."""
    return a.label == b.label and _similarity(a, b) > 0.5


def _alignment_score(a: Term, b: Term) -> float:
    shorter, longer = sorted(term.chars / term.visits + 1 for term in (a, b))
    has_same_text = a.literal is not None and a.literal == b.literal
    return 1 + _similarity(a, b) + shorter / longer + has_same_text


def _align(left: Sequence[Term], right: Sequence[Term]) -> list[tuple[Term, bool]]:
    """Merge two sequences along their optimal alignment into (term, is_mismatch) pairs."""
    for group in [
        term for term in (*left, *right) if term.is_group and term.label != PROSE_LABEL
    ]:
        member_labels = {part.label for part in group.parts}
        left, right = (
            _group_runs(terms, group.label, member_labels) for terms in (left, right)
        )
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in reversed(list(enumerate(left))):
        for j, b in reversed(list(enumerate(right))):
            match_score = (
                scores[i + 1][j + 1] + _alignment_score(a, b)
                if a.label == b.label
                else 0
            )
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    merged, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if i < len(left) and scores[i][j] == scores[i + 1][j]:
            merged.append((left[i], True))
            i += 1
        elif j < len(right) and scores[i][j] == scores[i][j + 1]:
            merged.append((right[j], True))
            j += 1
        else:
            merged.append((generalise(left[i], right[j]), False))
            i, j = i + 1, j + 1
    return merged


def _resolve_mismatches(aligned: list[tuple[Term, bool]]) -> list[Term]:
    """Collapse mismatches that repeat adjacent terms into a repetition; mark the rest optional."""
    resolved = []
    for entry in aligned:
        resolved.append(entry)
        while width := _trailing_repeat_width(resolved):
            terms, mismatches = zip(*resolved[-2 * width :])
            if width > 1:
                members = {term.label for term in terms}
                ungrouped = [
                    term._replace(optional=term.optional or is_mismatch)
                    for term, is_mismatch in aligned
                ]
                return _group_runs(ungrouped, f"({' '.join(sorted(members))})", members)
            resolved[-2:] = [
                (generalise(*terms)._replace(repeated=True), all(mismatches))
            ]
    return [
        term._replace(optional=term.optional or is_mismatch)
        for term, is_mismatch in resolved
    ]


def _trailing_repeat_width(aligned: list[tuple[Term, bool]]) -> int:
    """Return the width of a trailing tandem repeat where one copy is all mismatches, or 0."""
    for width in range(1, min(_MAX_TANDEM_REPEAT_WIDTH, len(aligned) // 2) + 1):
        halves = aligned[-2 * width : -width], aligned[-width:]
        has_unmatched_half = any(
            all(is_mismatch for _, is_mismatch in half) for half in halves
        )
        if has_unmatched_half and all(
            is_similar(a, b) for (a, _), (b, _) in zip(*halves)
        ):
            return width
    return 0
