"""Tokenize possibly malformed HTML into a well-nested stream of block elements and text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

OPEN, CLOSE, TEXT = range(3)
# Label suffixes that mark an element as boilerplate or content, based on its markup.
FURNITURE_MARK, CONTENT_MARK = "!", "*"
# Label placeholder for the page-specific number in a name like ``post-4711``.
NUMBER_MARK = "#"

Token = tuple[int, str, int]

# Number of outermost and innermost nesting levels that are never flattened.
_KEPT_LEVELS = 24
# Nesting limit for marked elements between those levels. Deeper ones become siblings.
_MAX_NESTED_MARKS = 8
_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|template|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |[!?][^>]*>?
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_CLASS_NUMBER = re.compile(r"(?<=[-_])\d{3,}$")
_ID_NUMBER = re.compile(r"\d+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BLOCK_TAGS = (
    _HEADINGS
    | _BOILERPLATE_TAGS
    | frozenset(
        """address article blockquote caption center dd details div dl dt fieldset figcaption figure
    hgroup legend li main ol p pre section summary table td th tr ul""".split()
    )
)
# Maps a start tag to the elements it implicitly closes and the scope boundaries that prevent this.
_LISTS = {"ul", "ol", "dl", "menu", "table"}
_CELLS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LISTS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _LISTS)),
    **dict.fromkeys(_CELLS, (_CELLS, {"table"})),
    "tr": ({"tr", *_CELLS}, {"table"}),
}
_ALLOWED_IN_PARAGRAPH = frozenset("audio button canvas object select svg video".split())
# Keywords in a class, id or role that indicate boilerplate or article content, respectively.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disclaimer discussion
    foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond search share sharing side
    sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())


def get_tag_name(label: str) -> str:
    """Return the tag name from an element's label."""
    return label.rstrip(FURNITURE_MARK + CONTENT_MARK).partition(".")[0]


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, its first class, id or role, and any boilerplate/content mark."""
    name, words, is_hidden = "", set(), False
    if attributes:
        values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
        words = {part.lower() for name in names for part in _NAME_PART.findall(name)}
        if names:
            number_pattern = _CLASS_NUMBER if values.get("class") else _ID_NUMBER
            name = "." + number_pattern.sub(
                NUMBER_MARK, re.sub(r"[^\w-]", "", names[0][:40])
            )
        if tag in _HEADINGS:
            words.discard("header")
        is_hidden = "hidden" in values or bool(
            _HIDING_STYLE.search(values.get("style", ""))
        )
    if is_hidden or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return tag + name + FURNITURE_MARK
    return (
        tag
        + name
        + CONTENT_MARK * bool(tag in _CONTENT_WORDS or words & _CONTENT_WORDS)
    )


def _innermost_level(levels: dict[str, list[int]], tags: Iterable[str]) -> int:
    return max([levels[tag][-1] for tag in tags if levels[tag]], default=-1)


def _count_remaining_open(
    open_tags: list[str], levels: dict[str, list[int]], tag: str, is_end_tag: bool
) -> int:
    """Count the elements that ``tag`` leaves open. ``levels`` maps tag names to stack depths."""
    depth = len(open_tags)
    if is_end_tag:
        if depth and open_tags[-1] == tag:
            return depth - 1
        level = _innermost_level(levels, _HEADINGS if tag in _HEADINGS else (tag,))
        return depth if level < 0 else level
    if depth and open_tags[-1] == "p" and tag not in _ALLOWED_IN_PARAGRAPH:
        depth -= 1
    if tag in _IMPLIED_END_TAGS:
        tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
        for name in tags_to_close:
            if levels[name] and levels[name][-1] > _innermost_level(levels, scope_tags):
                depth = min(depth, levels[name][-1])
    return depth


def tokens(html: str) -> Iterator[Token]:
    """Yield (OPEN, label, 0), (CLOSE, tag, 0) and (TEXT, text, link length) in document order.

    Scripts, styles and comments are dropped, and inline elements are replaced by their text. Text
    tokens are never empty, and have entities decoded and whitespace collapsed.
    """
    parts = [*_TAG.split(html), None, "", "br", ""]
    open_tags = []
    levels = defaultdict(list)
    text_buffer = []
    link_chars = 0
    in_link = False
    for text, end_slash, tag, attributes in zip(
        *(parts[offset::5] for offset in (0, 2, 3, 4))
    ):
        if text:
            text_buffer.append(_decode_entities(text) if "&" in text else text)
            link_chars += in_link * len(text_buffer[-1])
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not end_slash and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in ("br", "hr"):
            continue
        if text_buffer:
            if block := " ".join("".join(text_buffer).split()):
                yield TEXT, block, min(link_chars, len(block))
            text_buffer, link_chars = [], 0
        if tag not in _BLOCK_TAGS or (tag == "svg" and attributes.endswith("/")):
            continue
        for _ in range(
            len(open_tags)
            - _count_remaining_open(open_tags, levels, tag, bool(end_slash))
        ):
            levels[open_tags[-1]].pop()
            yield CLOSE, open_tags.pop(), 0
            in_link = False
        if not end_slash:
            levels[tag].append(len(open_tags))
            open_tags.append(tag)
            yield OPEN, _build_label(tag, attributes), 0
    while open_tags:
        yield CLOSE, open_tags.pop(), 0


def limit_depth(stream: Iterable[Token]) -> Iterable[Token]:
    """Limit nesting depth, preserving all text. Text inside boilerplate stays inside boilerplate.

    Only elements far from both the root and their deepest leaf change. Unmarked ones are unwrapped
    into their parent. Marked ones beyond the nesting limit split their parent and become siblings.
    """
    stream = list(stream)
    middle_indices = _find_middle_elements(stream)
    return _flatten(stream, middle_indices) if middle_indices else stream


def _find_middle_elements(stream: list[Token]) -> set[int]:
    """Return the OPEN/CLOSE indices of elements whose depth and height reach ``_KEPT_LEVELS``."""
    middle_indices, starts, heights = set(), [], [0]
    for index, (kind, _, _) in enumerate(stream):
        if kind == OPEN:
            starts.append(index)
            heights.append(0)
        elif kind == CLOSE:
            start, height = starts.pop(), heights.pop()
            heights[-1] = max(heights[-1], height + 1)
            if height >= _KEPT_LEVELS and len(starts) >= _KEPT_LEVELS:
                middle_indices.update((start, index))
    return middle_indices


def _flatten(stream: list[Token], middle_indices: set[int]) -> Iterator[Token]:
    marked_stack, keep_flags = [], []
    for index, token in enumerate(stream):
        kind, label, _ = token
        if index not in middle_indices:
            yield token
        elif kind == OPEN:
            splits_parent = len(marked_stack) > _MAX_NESTED_MARKS
            splits_boilerplate = splits_parent and marked_stack[-1].endswith(
                FURNITURE_MARK
            )
            allowed_marks = (
                FURNITURE_MARK if splits_boilerplate else (FURNITURE_MARK, CONTENT_MARK)
            )
            keep_flags.append(label.endswith(allowed_marks))
            if keep_flags[-1]:
                if splits_parent:
                    yield CLOSE, get_tag_name(marked_stack[-1]), 0
                marked_stack.append(label)
                yield token
        elif keep_flags.pop():
            marked_stack.pop()
            yield token
            if len(marked_stack) > _MAX_NESTED_MARKS:
                yield OPEN, marked_stack[-1], 0


def _decode_entities(text: str) -> str:
    # Numeric references with thousands of digits are invalid and exceed Python's int parsing limit.
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
