"""Cue scores from an element's tag, class and id. These are classifier features, not rules."""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

# How explicitly an element is marked as main content, from weakest to strongest.
UNMARKED, NAMED, MAIN, ARTICLE = range(4)

# Tags that usually indicate boilerplate.
TAG_CUES = {
    "aside_tag": ("nav", "aside", "menu", "dialog"),
    "header_tag": ("header",),
    "footer_tag": ("footer",),
    "form_tag": ("form",),
}
# Keywords in class, id and role attributes that usually indicate boilerplate.
NAME_CUES = {
    "advert_name": "ad ads advert adverts advertisement advertising sponsor sponsored promo banner",
    "comment_name": "comment comments reply replies respond",
    "notice_name": (
        "cookie cookies consent gdpr notice popup modal newsletter subscribe signup login"
    ),
    "menu_name": (
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar"
    ),
    "side_name": "sidebar side aside complementary widget related recommended search share social",
    "header_name": "header head masthead",
    "footer_name": "footer foot contentinfo copyright",
}
CUES = (*TAG_CUES, *NAME_CUES)

MAIN_NAMES = frozenset("article content entry main post story".split())
# Keywords that only describe position or appearance, so they do not lower a name's cue score.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box container inner item left links list page right section site "
    "slot text top unit wrap wrapper".split()
)

_CUE_WORDS = [frozenset(words.split()) for words in NAME_CUES.values()]
_KNOWN_NAMES = MAIN_NAMES.union(LAYOUT_NAMES, *_CUE_WORDS)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class ElementCues(NamedTuple):
    """An element's ``mark`` and a score from 0 to 1 for each entry in CUES.

    A name's score is the fraction of its words that are known keywords, so ``ad-slot`` scores 1
    and ``side-effects`` scores 0.5.
    """

    mark: int
    cues: tuple[float, ...]


def analyse_element(tag: str, attributes: str) -> tuple[ElementCues, bool]:
    """Return the cues for an opening tag and whether its attributes hide its content."""
    tag_cues = _ELEMENT_CUES_BY_TAG.get(tag, _EMPTY_ELEMENT_CUES)
    if not attributes or tag in ("html", "body"):
        return tag_cues, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    labels = " ".join([attrs.get(name, "") for name in ("class", "id", "role")]).split()
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(label)} for label in labels
    ]
    matched_sets = [words for words in word_sets if words & _KNOWN_NAMES]
    return _score_cues(tag, matched_sets) if matched_sets else tag_cues, is_hidden


def _score_cues(tag: str, word_sets: list[set[str]]) -> ElementCues:
    def score(keywords: frozenset[str]) -> float:
        return max(
            (
                len(words & _KNOWN_NAMES) / len(words)
                for words in word_sets
                if words & keywords
            ),
            default=0.0,
        )

    mark = {"article": ARTICLE, "main": MAIN}.get(tag, NAMED * (score(MAIN_NAMES) == 1))
    tag_scores = (float(tag in tags) for tags in TAG_CUES.values())
    return ElementCues(mark, (*tag_scores, *map(score, _CUE_WORDS)))


_EMPTY_ELEMENT_CUES = _score_cues("", [])
_ELEMENT_CUES_BY_TAG = {
    tag: _score_cues(tag, []) for tag in chain(("article", "main"), *TAG_CUES.values())
}
