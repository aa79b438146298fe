"""Single-pass parser that splits HTML into a flat list of text blocks, tolerating bad markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from fleetframe.llm.html_cues import ARTICLE, CUES, NAMED, UNMARKED, analyse_element

# Tags grouped by their effect on text flow. All other tags, including unknown ones, are inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li "
    "main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noframes noembed".split()
)
_HIDDEN_TAGS = frozenset(
    "template svg select button object canvas audio video datalist annotation".split()
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th tr".split())

_NO_CUES = (0.0,) * len(CUES)
_ADVERT_CUE_INDEX = CUES.index("advert_name")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An open element and its inherited state. Element ids are assigned in document order.

    ``region`` is the id of the innermost enclosing element with a ``mark``. ``cues`` holds the
    maximum cue scores of the enclosing elements inside that region, and ``cued`` is the id of the
    innermost one with a cue. ``outer_cues`` holds the scores of the region and its ancestors.
    """

    tag: str = ""
    block_tag: str = ""
    containers: tuple[int, ...] = (0, 0)
    region: int = 0
    mark: int = UNMARKED
    cued: int = 0
    cues: tuple[float, ...] = _NO_CUES
    outer_cues: tuple[float, ...] = _NO_CUES
    unseen: bool = False
    link: bool = False


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


def extract_text_blocks(html: str) -> list[Block]:
    """Return all visible text, split at block-level tags, in document order.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space,
    and two in a row end the block. Inline text with an advert cue score of 1 is emitted as a
    separate block after the one that contains it.
    """
    blocks = []
    for fragments in _iter_text_runs(html):
        for is_advert in (False, True):
            group = [
                fragment
                for fragment in fragments
                if (fragment[1].cues[_ADVERT_CUE_INDEX] == 1) == is_advert
            ]
            if words := "".join(text for text, _ in group).split():
                linked_words = "".join(
                    text for text, element in group if element.link
                ).split()
                link_density = sum(map(len, linked_words)) / sum(map(len, words))
                text_elements = (
                    element for text, element in group if not text.isspace()
                )
                least_cued = min(
                    text_elements, key=lambda element: (element.region, element.cued)
                )
                blocks.append(
                    Block(" ".join(words), len(words), link_density, least_cued)
                )
    return blocks


def _iter_text_runs(html: str) -> Iterator[list[tuple[str, Element]]]:
    """Yield the text fragments of each block, each paired with its innermost enclosing element."""
    stack = _OpenElementStack()
    fragments = []
    after_break = False
    for text, closing, tag, attributes in _tokens(html):
        if text and not stack.top.unseen:
            fragments.append((text, stack.top))
            after_break = after_break and text.isspace()
        if tag == "br" and not after_break:
            fragments.append((" ", stack.top))
            after_break = True
        elif tag and tag not in _RAW_TEXT_TAGS:
            if fragments and tag in _BLOCK_TAGS and not stack.top.unseen:
                yield fragments
                fragments = []
            if closing:
                stack.close(tag)
            elif tag not in _VOID_TAGS:
                stack.open(tag, attributes)
    yield fragments


def _tokens(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield ``(decoded preceding text, closing slash, tag, attributes)`` for each markup token."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        yield _decode_entities(html[pos : match.start()]), closing, tag, attributes
        pos = match.end()
        if tag in _RAW_TEXT_TAGS and not closing and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
    yield _decode_entities(html[pos:]), "", "", ""


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


class _OpenElementStack:
    """Stack of open elements that implicitly closes those whose end tag is optional in HTML."""

    def __init__(self) -> None:
        self.top = Element()
        self._below: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._opened = 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS and not self.top.unseen
        if tag in _HIDDEN_TAGS and attributes.endswith("/"):
            return
        if tag == "a":
            self.close("a")
        if is_block and self.top.block_tag == "p":
            self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self.top.block_tag == tag:
            self.close(tag)
        self._opened += 1
        self._open_tags[tag] += 1
        self._below.append(self.top)
        self.top = _create_child_element(
            self.top, tag, attributes, self._opened, is_block
        )

    def close(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self.top.tag] -= 1
            self.top = self._below.pop()


def _create_child_element(
    parent: Element, tag: str, attributes: str, element_id: int, is_block: bool
) -> Element:
    (mark, cues), is_hidden = analyse_element(tag, attributes)
    # Descendants of an article often have article-like names, so they do not start a new region.
    if mark and not (mark == NAMED and parent.mark == ARTICLE):
        region_fields = (
            element_id,
            mark,
            0,
            _NO_CUES,
            tuple(map(max, parent.outer_cues, parent.cues, cues)),
        )
    elif any(cues):
        cues = tuple(map(max, parent.cues, cues))
        region_fields = parent.region, parent.mark, element_id, cues, parent.outer_cues
    else:
        region_fields = (
            parent.region,
            parent.mark,
            parent.cued,
            parent.cues,
            parent.outer_cues,
        )
    return Element(
        tag,
        tag if is_block else parent.block_tag,
        (element_id, *parent.containers[:4]) if is_block else parent.containers,
        *region_fields,
        parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        parent.link or (tag == "a" and "href" in attributes.lower()),
    )
