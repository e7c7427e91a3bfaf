"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by link density, length and stop word density.
Many blocks are too short for that, so the second pass labels them from the nearest good or bad
block on either side (Pomikálek, "Removing boilerplate and duplicate content from web corpora",
2011).

Both passes also use the markup. Blocks marked as boilerplate are bad even if they look like prose,
as reader comments do. If an element is marked as the article, or has the best first-pass prose
score, its boundaries count as good neighbours and everything outside it as bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repeatscan.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from repeatscan.llm.texts import map_texts

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he his i in is it not of on or she that the"
    " their they this to was we were which will with you"
    " als am auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich"
    " sie und von wie wird zu"
    " à au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se sur un"
    " une"
    " al como con del el las lo los más no para pero por su una y".split()
)

_GOOD = "good"
_LIKELY = "likely"
_UNSURE = "unsure"
_BAD = "bad"

# Prose score per character by label, and the multiplier for containers next to the headline.
_PROSE_WEIGHTS = {_GOOD: 3, _LIKELY: 2, _UNSURE: 1, _BAD: 0}
_HEADLINE_BONUS = 4


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters.

    Attributes:
        max_link_density: A block with a larger fraction of its text in links is bad.
        max_article_link_density: The same limit inside an article, where prose often has links.
        short_length: Shorter blocks cannot be classified without context.
        long_length, high_stop_density: A block that meets both is good.
        low_stop_density: A block that meets this, and is not short, is likely to be good.
    """

    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    thresholds: BlockThresholds = BlockThresholds(),
) -> DataFrame:
    """Add ``text``, the article text of each page, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. HTML entities are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. A null page, or one without an article, yields an empty string.
    Malformed markup is parsed best-effort. Pages are never truncated, and no shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page, thresholds) for page in batch.to_pylist()],
            pa.string(),
        )

    extracted = pages.withColumn(
        "text", map_texts(html, lambda: extract_batch, "string")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_article_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the article text from a single page."""
    blocks = parse_blocks(html)
    article = _select_article_by_markup(blocks, thresholds)
    if not any(block.element.article for block in article):
        blocks = article or blocks
        labels = [
            _classify_block(block, thresholds, thresholds.max_link_density)
            for block in blocks
        ]
        article = _select_article_by_prose_score(blocks, labels) or article
    if article:
        blocks, boundary_label = article, _GOOD
        labels = [
            _classify_block(block, thresholds, thresholds.max_article_link_density)
            for block in blocks
        ]
        # In an article one good neighbour is enough, so prose next to a link list is not dropped.
        labels = [_LIKELY if label == _UNSURE else label for label in labels]
    else:
        labels, boundary_label = (
            _apply_length_fallback(blocks, labels, thresholds),
            _BAD,
        )

    prev_labels = _forward_fill_labels(labels, boundary_label)
    next_labels = _forward_fill_labels(labels[::-1], boundary_label)[::-1]
    labels = [
        _GOOD if label == _LIKELY and _GOOD in context_labels else label
        for label, *context_labels in zip(labels, prev_labels, next_labels)
    ]
    good_parents = {
        block.element.parent for block, label in zip(blocks, labels) if label == _GOOD
    }
    return "\n\n".join(
        block.text
        for block, label, *context_labels in zip(
            blocks, labels, prev_labels, next_labels
        )
        if label == _GOOD
        or (label != _BAD and _is_good_by_context(block, context_labels, good_parents))
    )


def _classify_block(
    block: Block, thresholds: BlockThresholds, max_link_density: float
) -> str:
    """Label a block independently of its neighbours (first pass)."""
    if _is_boilerplate(block):
        return _BAD
    if block.element.tag == "h1" and (block.element.article or not block.link_density):
        return _LIKELY
    if block.link_density > max_link_density:
        return _BAD
    if len(block.text) < thresholds.short_length:
        return _UNSURE
    words = block.text.lower().split()
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_length
    ):
        return _GOOD
    return _LIKELY if stop_density >= thresholds.low_stop_density else _UNSURE


def _forward_fill_labels(labels: Iterable[str], boundary_label: str) -> list[str]:
    """Return, for each block, the label of the nearest preceding good or bad block."""

    def fill_forward(last_label: str, label: str) -> str:
        return label if label in (_GOOD, _BAD) else last_label

    return list(accumulate(labels, fill_forward, initial=boundary_label))[:-1]


def _is_good_by_context(
    block: Block, context_labels: Sequence[str], good_parents: set[Element]
) -> bool:
    """Return whether to keep an undecided block, based on its neighbours (second pass).

    If both neighbours have the same label, the block takes it. Otherwise a heading takes the label
    that follows it, and a paragraph or list item is kept if it shares a parent with a good block.
    """
    if context_labels[0] == context_labels[1]:
        return context_labels[0] == _GOOD
    element = block.element
    if element.tag in HEADINGS:
        return context_labels[1] == _GOOD
    if element.tag == "li":
        return element.parent.parent in good_parents
    return element.tag in ("p", "pre", "blockquote") and element.parent in good_parents


def _is_boilerplate(block: Block) -> bool:
    """Return whether a block is boilerplate, including header content other than article titles."""
    element = block.element
    is_title = element.tag in HEADINGS and (element.article or element.main)
    return element.furniture or (element.header and not is_title)


def _select_article_by_markup(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    """Return the blocks in the page's ``article`` element, falling back to ``main``, if present.

    Teasers are also marked as articles, so prefer articles containing the headline, then those at
    least half as long as the longest. Select none if most of the page's text is outside them.
    """
    blocks = [block for block in blocks if not _is_boilerplate(block)]
    for region_type in ("article", "main"):
        sizes: Counter[Element | None] = Counter()
        headline_regions = set()
        for block in blocks:
            region = getattr(block.element, region_type)
            sizes[region] += len(block.text) * (1 - block.link_density)
            if region and block.element.tag == "h1":
                headline_regions.add(region)
        outside_size = sizes.pop(None, 0)
        max_size = max(sizes.values(), default=0)
        if headline_regions or (
            sizes and outside_size < max(3 * max_size, thresholds.long_length)
        ):
            selected = headline_regions or {
                region for region, size in sizes.items() if 2 * size >= max_size
            }
            return [
                block
                for block in blocks
                if _belongs_to_article(
                    block, region_type, selected, bool(headline_regions)
                )
            ]
    return []


def _belongs_to_article(
    block: Block, region_type: str, regions: set[Element], has_headline: bool
) -> bool:
    """Return whether a block is in ``regions``, or is an outside headline when they have none."""
    is_fallback_headline = (
        block.element.tag == "h1" and not has_headline and not block.link_density
    )
    return is_fallback_headline or getattr(block.element, region_type) in regions


def _select_article_by_prose_score(
    blocks: list[Block], labels: list[str]
) -> list[Block]:
    """Return the blocks in the container with the best prose score and in its matching siblings.

    This separates an article from unmarked comments and notices, which each have their own
    container. The result is empty if the selection would cover the whole page.
    """
    prose_scores: Counter[Element | None] = Counter()
    block_counts = Counter(block.element for block in blocks)
    for block, label in zip(blocks, labels):
        container = (
            block.element if block_counts[block.element] > 1 else block.element.parent
        )
        prose_scores[container and container.holder] += (
            len(block.text) * _PROSE_WEIGHTS[label]
        )
    headlines = [
        b for b, label in zip(blocks, labels) if b.element.tag == "h1" and label != _BAD
    ]
    headline_parents = {block.element.parent for block in headlines}

    def score_container(element: Element) -> int:
        return prose_scores[element] * (
            _HEADLINE_BONUS if {element, element.parent} & headline_parents else 1
        )

    best = max(filter(None, +prose_scores), key=score_container, default=None)
    if best is None or prose_scores[None] > prose_scores[best]:
        return []

    def matches_best(element: Element) -> bool:
        is_similar = (element.parent, element.tag, element.classes) == (
            best.parent,
            best.tag,
            best.classes,
        )
        return element is best or (
            is_similar and (element.tag == "section" or bool(element.classes))
        )

    membership = {None: False} | dict.fromkeys(
        filter(matches_best, filter(None, +prose_scores)), True
    )
    inside_mask = [_is_inside_container(block.element, membership) for block in blocks]
    if all(inside_mask):
        return []
    headline = (
        headlines[-1]
        if headlines and not any(map(membership.get, headline_parents))
        else None
    )
    selected = (
        block
        for block, is_inside in zip(blocks, inside_mask)
        if is_inside or block is headline
    )
    return [block for block in selected if not _is_boilerplate(block)]


def _is_inside_container(element: Element, cache: dict[Element | None, bool]) -> bool:
    """Look up membership via the nearest cached ancestor, and memoize it along the path."""
    path = []
    while element not in cache:
        path.append(element)
        element = element.parent
    cache.update(dict.fromkeys(path, cache[element]))
    return cache[element]


def _apply_length_fallback(
    blocks: list[Block], labels: list[str], thresholds: BlockThresholds
) -> list[str]:
    """Fall back to length alone if no block is good, e.g. when the language has no stop list."""
    if _GOOD in labels:
        return labels
    lengths = [
        0 if label == _BAD else len(block.text) for block, label in zip(blocks, labels)
    ]
    min_length = min(thresholds.long_length, max([1, *lengths]))
    return [
        _GOOD if length >= min_length else label
        for length, label in zip(lengths, labels)
    ]
