"""Features for classifying a page's text blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

from fleetframe.llm.html_blocks import Block
from fleetframe.llm.html_cues import CUES, UNMARKED

# Derived from the word counts and link densities of a block, its neighbours and its ancestors.
TEXT_FEATURES = (
    "region_share",
    "region_link_density",
    "cued_share",
    "cued_link_density",
    "near_densest",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)
MARKUP_FEATURES = (
    *CUES,
    *(f"outer_{cue}" for cue in CUES),
    "strongest_cue",
    "marks_behind",
    "mark",
    "next_mark",
    "title_in_region",
    "linked_heading_in_region",
    "heading_rank",
    "list_item",
)
FEATURES = (*MARKUP_FEATURES, *TEXT_FEATURES)

_HEADING_RANKS = {"h1": 2} | dict.fromkeys(("h2", "h3", "h4", "h5", "h6"), 1)


def compute_block_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield a feature vector, in FEATURES order, for each block of one page.

    A block's *region* is its innermost ancestor marked as main content, if any. ``region_share``
    is the region's count of unlinked, cue-free words relative to the largest region's, which helps
    detect teasers. The *cued* element is the innermost ancestor with a cue, and ``cued_share`` is
    its fraction of the page's unlinked words: a page-wide wrapper scores near 1 whatever its name.
    """
    region_counts = _ElementWordCounts()
    cued_counts = _ElementWordCounts()
    for block in blocks:
        cued_counts.add(block.element.cued, block)
        if not block.element.cued:
            region_counts.add(block.element.region, block)
    max_region_words = max(
        (words for region, words in region_counts.unlinked.items() if region), default=0
    )
    total_unlinked_words = cued_counts.unlinked.total()
    max_mark = max((block.element.mark for block in blocks), default=0)
    headings = [
        block.element for block in blocks if block.element.block_tag in _HEADING_RANKS
    ]
    titled_regions = {
        heading.region for heading in headings if heading.block_tag == "h1"
    }
    linked_heading_regions = {heading.region for heading in headings if heading.link}
    densest_container = _find_densest_container(blocks)

    padded_stats = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    for i, (*_, element) in enumerate(blocks, 1):
        yield (
            *element.cues,
            *element.outer_cues,
            max(element.cues),
            max_mark - element.mark,
            element.mark,
            blocks[i].element.mark if i < len(blocks) else UNMARKED,
            (
                (1 if element.region in titled_regions else -1)
                if titled_regions and element.region
                else 0
            ),
            element.region in linked_heading_regions,
            _HEADING_RANKS.get(element.block_tag, 0),
            element.block_tag == "li",
            (
                (region_counts.unlinked[element.region] + 1) / (max_region_words + 1)
                if element.region
                else 0
            ),
            region_counts.link_density(element.region),
            (
                cued_counts.unlinked[element.cued] / (total_unlinked_words + 1)
                if element.cued
                else 1
            ),
            cued_counts.link_density(element.cued) if element.cued else 0,
            densest_container in element.containers,
            *padded_stats[i],
            *padded_stats[i - 1],
            *padded_stats[i + 1],
        )


class _ElementWordCounts:
    """Total and unlinked word counts, keyed by the id of the containing element."""

    def __init__(self) -> None:
        self.words, self.unlinked = Counter(), Counter()

    def add(self, element_id: int, block: Block) -> None:
        self.words[element_id] += block.words
        self.unlinked[element_id] += block.unlinked_words

    def link_density(self, element_id: int) -> float:
        return (
            1 - self.unlinked[element_id] / self.words[element_id]
            if self.words[element_id]
            else 0
        )


def _find_densest_container(blocks: Sequence[Block]) -> int | None:
    """Return the id of the container whose child blocks have the most unlinked words.

    Wrappers around a single block are skipped, and the block then counts at half weight.
    """
    block_counts = Counter(
        chain.from_iterable(set(block.element.containers) for block in blocks)
    )
    scores = Counter()
    for block in blocks:
        _, parent, *ancestors = block.element.containers
        container = next(
            (
                ancestor
                for ancestor in (parent, *ancestors)
                if block_counts[ancestor] > 1
            ),
            parent,
        )
        scores[container] += block.unlinked_words * (1 if container == parent else 0.5)
    return max(scores, key=scores.get, default=None)
