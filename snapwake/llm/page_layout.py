"""Locate a page's main content from its markup and element tree."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

from snapwake.llm.html_blocks import HEADING_TAGS, Block, Element, Page

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in class names, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert alertdialog banner breadcrumb"
    " breadcrumbs byline comment comments complementary consent contentinfo cookie cookies"
    " copyright dialog disclaimer disqus foot footer gdpr header login masthead menu menubar modal"
    " nav navbar navigation newsletter notice pager pagination popup promo recommended related"
    " replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe"
    " teaser toolbar topbar widget".split()
)

# Keywords that indicate the article or one of its containers.
_STORY_WORDS = frozenset("article content entry main post story".split())

# Keywords that mark a class name as a page's state or topic, as in `has-sidebar` or `tag-social`.
_STATE_WORDS = frozenset("category has is no tag with without".split())

_LABEL_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NEVER_BOILERPLATE = frozenset("html body main".split())

# A paragraph adds its full score to its container and a decaying share to the next ancestors.
_SCORE_WEIGHT_BY_DISTANCE = (1.0, 0.6, 0.35)

# Tags that group paragraphs within an article and are never its container.
_GROUPING_TAGS = frozenset("blockquote dd dl figure li ol p ul".split())

# Score multipliers for a container whose tag or labels include a content keyword, and for one that
# holds the first, second or third paragraph after the headline.
_NAME_FACTOR = 1.5
_LEAD_FACTORS = (8.0, 4.0, 2.0)

# A box kind is native to the main container if its non-link text length there is at least this
# fraction of the dominant kind's.
_NATIVE_SHARE = 0.25


@dataclass(frozen=True)
class PageLayout:
    """Per-element `boilerplate` flags, and the element index ranges of the `main` container and
    the `headline`.

    `declared` is true if the markup explicitly identifies that container as an article. `native`
    holds the box kinds that contain most of its non-link text.
    """

    boilerplate: list[bool]
    main: range
    headline: range
    declared: bool
    native: frozenset[tuple[str, str]]

    @classmethod
    def of(cls, page: Page) -> PageLayout:
        """Detect the layout of `page`.

        The main container is the article element containing the headline (the longest `h1`), or the
        only article. Otherwise, fall back to the container with the highest text density score.
        """
        elements = page.elements
        boilerplate = _flag_boilerplate(page)
        blocks = [block for block in page.blocks if not boilerplate[block.element]]
        h1_blocks = [block for block in blocks if page.box(block).tag == "h1"]
        headline = (
            elements[max(h1_blocks, key=_non_link_text_length).element].box
            if h1_blocks
            else 0
        )
        candidates = (
            index
            for index, is_boilerplate in enumerate(boilerplate)
            if not is_boilerplate
        )
        articles = [index for index in candidates if _is_article(elements[index])]
        container = _find_innermost_container(articles, headline, elements)
        if container is None:
            densest = _find_densest_container(page, blocks, headline)
            fallback = articles[0] if len(articles) == 1 else densest
            container = (
                _find_innermost_container(articles, densest, elements) or fallback
            )

        main = _expand_container(container, headline, elements)
        length_by_kind = Counter()
        for block in blocks:
            length_by_kind[page.box(block).kind] += _non_link_text_length(block) * (
                block.element in main
            )
        min_length = _NATIVE_SHARE * max(length_by_kind.values(), default=0)
        return cls(
            boilerplate,
            main,
            range(headline, elements[headline].end if headline else 0),
            _is_article(elements[container]),
            frozenset(
                kind for kind, length in length_by_kind.items() if length >= min_length
            ),
        )


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_article(element: Element) -> bool:
    return element.tag == "article" or "articleBody" in element.labels


def _find_innermost_container(
    candidates: list[int], target: int, elements: list[Element]
) -> int | None:
    return max(
        (index for index in candidates if index <= target < elements[index].end),
        default=None,
    )


def _expand_container(container: int, headline: int, elements: list[Element]) -> range:
    """Return the container's index range, extended to a sibling headline and same-kind siblings."""
    element = elements[container]
    if _is_article(element):
        return range(container, element.end)
    has_sibling_headline = (
        0 < headline < container and elements[headline].parent == element.parent
    )
    has_sibling_headline = has_sibling_headline and elements[
        element.parent
    ].tag not in ("", "html", "body")
    sections = [container]
    if has_sibling_headline or element.classes or element.tag == "section":
        siblings = (
            index
            for index, other in enumerate(elements)
            if other.parent == element.parent
        )
        sections = [index for index in siblings if elements[index].kind == element.kind]
    return range(
        min(sections[0], headline) if has_sibling_headline else sections[0],
        elements[sections[-1]].end,
    )


def _flag_boilerplate(page: Page) -> list[bool]:
    """Return a boilerplate flag for each element.

    Markers on elements that wrap the whole article are ignored, because some sites put the page in
    a form, name a wrapper after its sidebar, or leave a menu unclosed.
    """
    elements = page.elements
    contains_main, contains_h1, text_lengths = ([0] * len(elements) for _ in range(3))
    for block in page.blocks:
        text_lengths[block.element] += _non_link_text_length(block)
    for index in reversed(range(1, len(elements))):
        tag = elements[index].tag
        parent = elements[index].parent
        contains_main[parent] |= contains_main[index] or tag == "main"
        contains_h1[parent] |= contains_h1[index] or tag == "h1"
        text_lengths[parent] += text_lengths[index]

    is_boilerplate, in_content = [False], [False]
    for index, element in enumerate(elements[1:], 1):
        words = _extract_label_words(element)
        markers = (words & _BOILERPLATE_WORDS) | ({element.tag} & _BOILERPLATE_TAGS)
        in_content.append(
            in_content[element.parent] or bool({element.tag, *words} & _STORY_WORDS)
        )
        is_content = (
            in_content[-1]
            if "header" in markers
            else 2 * text_lengths[index] > text_lengths[0]
        )
        wraps_content = contains_main[index] or (contains_h1[index] and is_content)
        is_exempt = wraps_content or element.tag in _NEVER_BOILERPLATE
        is_boilerplate.append(
            is_boilerplate[element.parent] or bool(markers and not is_exempt)
        )
    return is_boilerplate


def _extract_label_words(element: Element) -> set[str]:
    """Return the lowercased words in an element's labels, skipping state and topic labels."""
    label_words = set()
    # Skip headings, whose ids are usually generated from their text.
    for label in element.labels.split() if element.tag not in HEADING_TAGS else ():
        words = {word.lower() for word in _LABEL_WORD.findall(label)}
        if not words & _STATE_WORDS:
            label_words |= words
    return label_words


def _find_densest_container(page: Page, blocks: list[Block], headline: int) -> int:
    elements = page.elements
    scores = Counter()
    boosts = {}
    lead_factors = iter(_LEAD_FACTORS if headline else ())
    block_starts = sorted(block.element for block in page.blocks)
    for block in filter(_non_link_text_length, blocks):
        box = page.box(block)
        is_only_block = (
            bisect_left(block_starts, box.end) - bisect_left(block_starts, box.box) == 1
        )
        container = box.parent if is_only_block and box.tag != "td" else box.box
        while elements[container].tag in _GROUPING_TAGS:
            container = elements[container].parent
        if block.element > headline and box.tag not in HEADING_TAGS:
            boosts.setdefault(container, next(lead_factors, 1.0))
        for weight in _SCORE_WEIGHT_BY_DISTANCE[: elements[container].depth + 1]:
            scores[container] += weight * _non_link_text_length(block)
            container = elements[container].parent

    def score_container(container: int) -> float:
        content_words = {
            elements[container].tag,
            *_extract_label_words(elements[container]),
        } & _STORY_WORDS
        return (
            scores[container]
            * boosts.get(container, 1.0)
            * (_NAME_FACTOR if content_words else 1.0)
        )

    return max(scores, key=score_container, default=0)
