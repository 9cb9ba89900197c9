"""Main content extraction: selects the wrapper slots that contain the article.

Selection uses the wrapper's statistics across all pages of its host: constant text belongs to the
template, link text is navigation, and repeated records after the body are comments.
"""

from __future__ import annotations

from collections.abc import Iterator

from starloom.llm.markup import CONTENT_MARK, FURNITURE_MARK, get_tag_name
from starloom.llm.wrappers import PAGE_LABEL, PROSE_LABEL, TEXT_LABEL, Term, is_similar

# Minimum number of identical occurrences before text can count as template text.
MIN_TEMPLATE_VISITS = 3
_TEMPLATE_WEIGHT = 0.1
# Scores are multiplied by this factor for each article hint, and divided by it for record lists.
_HINT_FACTOR = 4
# A headline with this many characters around it indicates a full article rather than a summary.
_ARTICLE_CHARS = 400
# These labels repeat in normal article layout, so they are not treated as records.
_CONTENT_LABELS = frozenset(
    {PROSE_LABEL, "section", "table", "tr", "td", "th", "p", "figure"}
)
_LIST_TAGS = ("ul", "ol")


def find_article_blocks(page: Term) -> list[int]:
    """Return the article's block indices in page order, given a wrapper that matched the page."""
    matched = [part for part in _flatten_groups(page) if part.blocks is not None]
    avg_page_chars = sum(part.chars / min(part.visits, page.visits) for part in matched)
    region, headlines = _remove_boilerplate(page, avg_page_chars), []
    while (main_child := _find_main_child(region)) is not None:
        if main_child.blocks is None:
            return []
        for sibling in region.parts[: region.parts.index(main_child)]:
            headlines += _matched_headlines(sibling)
        region = main_child
    if _is_template_text(region):
        # If all of a host's pages are duplicates, the article is constant too, so ignore literals.
        return find_article_blocks(_clear_literals(page))
    selected = [region] if _matched_headlines(region) else [*headlines[-1:], region]
    return sorted(
        block
        for term in selected
        for block in _iter_content_blocks(term, region.visits / 2)
    )


def _clear_literals(term: Term) -> Term:
    return term._replace(literal=None, parts=tuple(map(_clear_literals, term.parts)))


def _matched_children(term: Term) -> list[Term]:
    return [part for part in term.parts if part.blocks is not None]


def _text_slots(term: Term) -> list[Term]:
    return [node for node in term.walk() if node.label == TEXT_LABEL]


def _is_template_text(term: Term) -> bool:
    return term.literal is not None and term.visits >= MIN_TEMPLATE_VISITS


def _is_h1(term: Term) -> bool:
    return term.label.startswith("h1")


def _headlines(term: Term) -> list[Term]:
    return [
        node for node in term.walk() if _is_h1(node) and not _is_template_text(node)
    ]


def _matched_headlines(term: Term) -> list[Term]:
    return [headline for headline in _headlines(term) if headline.blocks is not None]


def _flatten_groups(term: Term) -> Iterator[Term]:
    """Yield the term's children, recursively replacing non-prose groups with their members."""
    for part in term.parts:
        if part.is_group and part.label != PROSE_LABEL:
            for member in _flatten_groups(part):
                yield member._replace(
                    repeated=member.repeated or member.visits > part.visits
                )
        else:
            yield part


def _remove_boilerplate(term: Term, page_chars: float) -> Term:
    """Remove elements marked as boilerplate, but keep the headline of a nested header."""
    parts = []
    for part in _flatten_groups(term):
        if not part.label.endswith(FURNITURE_MARK) or _is_content_container(
            part, page_chars
        ):
            parts.append(_remove_boilerplate(part, page_chars) if part.parts else part)
        elif "header" in part.label and term.label != PAGE_LABEL:
            parts += filter(_is_h1, part.walk())
    return Term(term.label, tuple(parts), *term[2:])


def _is_content_container(term: Term, page_chars: float) -> bool:
    """Return whether apparent boilerplate, like a form or ``with-sidebar``, wraps the content."""
    text_share = (term.chars - term.link_chars) / term.visits / (page_chars or 1)
    if text_share > 0.8 and get_tag_name(term.label) == "form":
        return True
    has_h1_or_main = any(
        get_tag_name(node.label) in ("h1", "main") for node in term.walk()
    )
    return text_share > 0.3 and has_h1_or_main and "header" not in term.label


def _is_record_list(term: Term) -> bool:
    """Return whether the term is mostly a list of records with multiple fields or a caption."""
    if get_tag_name(term.label) in _CONTENT_LABELS - {"section"} or not term.parts:
        return False
    prose = [member for part in term.parts if part.is_group for member in part.parts]
    lists = [member for member in prose if get_tag_name(member.label) in _LIST_TAGS]
    records = [part for container in (term, *lists) for part in container.parts] + [
        term
    ]
    has_caption = _is_template_text(term.parts[0]) or any(
        member.label[0] == "h" for member in prose
    )
    return any(
        record.repeated
        and get_tag_name(record.label) not in _CONTENT_LABELS
        and 4 * record.chars > 3 * term.chars
        and (has_caption or len(_text_slots(record)) > 1)
        for record in records
    ) and not _headlines(term)


def _text_weight(term: Term) -> float:
    """Count the non-link characters, down-weighting template text."""
    if _is_template_text(term):
        return (term.chars - term.link_chars) * _TEMPLATE_WEIGHT
    if term.label == TEXT_LABEL:
        return term.chars - term.link_chars
    return sum(map(_text_weight, term.parts))


def _score_content(term: Term, region: Term) -> tuple[float, int]:
    """Return the term's per-page content score and its number of article hints."""
    weight = 1 + _text_weight(term) / min(term.visits, region.visits)
    if _is_record_list(term) and not term.label.endswith(CONTENT_MARK):
        return weight / _HINT_FACTOR, 0
    num_hints = any(node.label.endswith(CONTENT_MARK) for node in term.walk())
    if _headlines(term):
        num_hints += 1 + (weight > _ARTICLE_CHARS)
    return weight * _HINT_FACTOR**num_hints, num_hints


def _find_main_child(region: Term) -> Term | None:
    """Return the child that contains the entire article body, or None if there is none."""
    children = _matched_children(region)
    if not children or get_tag_name(region.label) == "article":
        return None
    scores = [_score_content(part, region) for part in children]
    best_score, num_hints = max(scores)
    best = children[scores.index((best_score, num_hints))]
    share = best_score / sum(score for score, _ in scores)
    if best.is_group or _is_h1(best) or _article_starts_in(region, best, num_hints):
        return None
    similar_siblings = [
        part for part in children if part is not best and is_similar(part, best)
    ]
    if num_hints and (not similar_siblings or _headlines(best)):
        return best if share > 1 / 2 else None
    if missing_part := _find_missing_article_part(region, best, best_score):
        return missing_part
    has_many_blocks = sum(slot.visits for slot in _text_slots(best)) > best.visits
    is_dominant = (
        best.label in ("div", "td", "tr") and has_many_blocks and share > 2 / 3
    )
    return (
        best
        if not best.repeated and share > 1 / 2 and (is_dominant or not similar_siblings)
        else None
    )


def _article_starts_in(region: Term, best: Term, num_hints: int) -> bool:
    """Return whether the region itself holds the headline and article content outside ``best``."""
    direct_content = [part for part in region.parts if part.is_group or _is_h1(part)]
    if (
        region.label == PAGE_LABEL
        or _headlines(best)
        or not any(map(_headlines, direct_content))
    ):
        return False
    return not num_hints or sum(len(_text_slots(part)) for part in direct_content) > 1


def _find_missing_article_part(
    region: Term, best: Term, best_score: float
) -> Term | None:
    """Return the child, if any, that is absent here but holds the article on pages with ``best``."""
    for part in region.parts:
        neither_repeats = not part.repeated and not best.repeated
        must_cooccur = neither_repeats and part.visits + best.visits > region.visits
        if part.blocks is None and must_cooccur and _headlines(part):
            return part if _score_content(part, region)[0] > best_score else None
    return None


def _iter_content_blocks(term: Term, template_visits: float) -> Iterator[int]:
    """Yield the term's blocks, skipping template text, link lists and trailing comment threads."""
    yield from term.blocks or ()
    body_chars = 0
    for part in term.parts:
        is_plain = "." not in part.label and part.label not in _LIST_TAGS
        is_prose = part.is_group or (term.label == PROSE_LABEL and is_plain)
        if (
            part.blocks is None
            or (_is_template_text(part) and part.visits > template_visits)
            or (2 * part.link_chars > part.chars and not is_prose and not _is_h1(part))
            or (body_chars > _ARTICLE_CHARS / 2 * term.visits and _is_record_list(part))
        ):
            continue
        body_chars += part.chars
        yield from _iter_content_blocks(part, template_visits)
