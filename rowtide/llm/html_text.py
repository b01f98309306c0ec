"""Main-text extraction from HTML by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block by length, link density and stop-word density. The second
resolves each ambiguous block using its nearest good or bad neighbours.

Adverts, notices and reader comments also look like prose, so semantic markup takes precedence:
blocks marked as boilerplate are dropped, and a marked article narrows the search and relaxes the
rules. Otherwise, only blocks in the element with the most prose can be good without context.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rowtide.frames import named
from rowtide.llm.columns import text_bytes
from rowtide.llm.html_blocks import HEADING_TAGS, Block, Role, parse_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i in is it its not of on
    or she that the their they this to was we were which will with you
    aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit
    nach nicht sich sie sind und von war wie wir zu
    à au avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui
    se son sont sur un une
    al como con del el este las lo los más no para pero por su sus una y""".split()
)
_PROSE_TAGS = frozenset("p pre blockquote li dt dd th td".split())
_PAGE_TAGS = ("", "html", "body")
_WORD = re.compile(r"\w+")


class _Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


_LabelledBlocks = list[tuple[Block, _Label]]


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    A block under ``short_chars`` is short. It counts as prose if its stop-word density is at least
    ``low_stop_density``, and as good if it reaches both ``high_stop_density`` and ``long_chars``.
    It counts as navigation if its link density exceeds ``max_link_density``, or twice that in a
    paragraph or marked article.
    """

    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    stop_words: frozenset[str] = STOP_WORDS


def extract_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_column: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column containing the main text of each page.

    Blocks are joined with a newline. One ``<br>`` becomes a space and two end a block. The text is
    empty if the page is null, empty or has no main content. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently, so duplicates get the same result. Empty
    input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        decoded = (value.as_py().decode("utf-8-sig", "replace") for value in batch)
        return pa.array(
            (extract_main_text(html, rules) for html in decoded), pa.string()
        )

    text = arrow_udf(extract_batch, "string")(text_bytes(named(html_column)))
    return pages.withColumn("text", text)


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks, is_article = _select_candidates(parse_blocks(html))
    labelled = [(block, _classify_block(block, rules, is_article)) for block in blocks]
    if labelled and not is_article:
        labelled = _seed_good_blocks(_relabel_by_main_container(labelled))
    keep_mask = _classify_by_context(labelled, is_article)
    return "\n".join(block.text for block, _ in compress(labelled, keep_mask))


def _select_candidates(blocks: Sequence[Block]) -> tuple[list[Block], bool]:
    """Return the candidate blocks based on markup, and whether they are marked as an article."""
    candidates = [block for block in blocks if not _is_boilerplate(block)]
    total_chars = _prose_chars(candidates)
    for role in (Role.ARTICLE, Role.STORY, Role.MAIN):
        marked = [block for block in candidates if block.element.within & role]
        tags = {block.element.tag for block in marked}
        has_headline = "h1" in tags and len(tags) > 1
        if marked and (has_headline or 3 * _prose_chars(marked) >= total_chars):
            preceding = (
                [] if "h1" in tags else candidates[: candidates.index(marked[0])]
            )
            headline = [block for block in preceding if block.element.tag == "h1"][-1:]
            return headline + marked, has_headline or role is not Role.MAIN
    return candidates, False


def _is_boilerplate(block: Block) -> bool:
    """Check whether a block is marked as boilerplate or is a non-heading in an article header."""
    is_in_header = (
        block.element.within & Role.HEADER and block.element.tag not in HEADING_TAGS
    )
    return bool(block.element.within & Role.FURNITURE or is_in_header)


def _prose_chars(blocks: Iterable[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _classify_block(block: Block, rules: BlockRules, is_article: bool) -> _Label:
    tag = block.element.tag
    if block.link_density > rules.max_link_density:
        is_tolerated = block.link_density <= 2 * rules.max_link_density and (
            is_article or tag == "p"
        )
        return (
            _Label.SHORT if is_tolerated or (is_article and tag == "h1") else _Label.BAD
        )
    if len(block.text) < rules.short_chars:
        return _Label.SHORT
    words = _WORD.findall(block.text.lower())
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_chars:
        return _Label.GOOD
    if stop_density >= rules.low_stop_density:
        return _Label.GOOD if is_article else _Label.NEAR_GOOD
    # Code, tables and other languages lack stop words, so defer content tags to the second pass.
    return _Label.SHORT if is_article or tag in _PROSE_TAGS else _Label.BAD


def _relabel_by_main_container(labelled: _LabelledBlocks) -> _LabelledBlocks:
    """Relabel prose outside the main container as ambiguous.

    The main container is the element with the most prose, favouring one that follows a headline.
    If its prose is in ``<p>`` tags, ``<div>`` blocks not already labelled bad are dropped.
    """
    char_counts = Counter()
    for block, label in labelled:
        weight = _prose_chars([block]) if label is not _Label.BAD else 0
        char_counts[block.element.flow, block.element.tag] += weight
    elements = (block.element for block, _ in labelled)
    after_h1 = {
        current.flow for previous, current in pairwise(elements) if previous.tag == "h1"
    }
    flow, tag = max(
        char_counts, key=lambda key: char_counts[key] * (3 if key[0] in after_h1 else 1)
    )
    return [
        (
            block,
            (
                label
                if label is _Label.BAD or block.element.flow.is_like(flow)
                else _Label.SHORT
            ),
        )
        for block, label in labelled
        if tag != "p" or block.element.tag != "div" or label is _Label.BAD
    ]


def _seed_good_blocks(labelled: _LabelledBlocks) -> _LabelledBlocks:
    """Promote blocks to good so that short articles have seeds for the second pass.

    Seeds are headlines directly above a paragraph and, if no block is good, the near-good blocks.
    """
    has_good = any(label is _Label.GOOD for _, label in labelled)
    seeded = []
    for (block, label), (next_block, next_label) in pairwise(
        [*labelled, (None, _Label.BAD)]
    ):
        is_headline = block.element.tag == "h1" and next_label is not _Label.BAD
        is_fallback = label is _Label.NEAR_GOOD and not has_good
        is_seed = is_fallback or (is_headline and _is_same_flow(next_block, block))
        seeded.append((block, _Label.GOOD if is_seed else label))
    return seeded


def _classify_by_context(labelled: _LabelledBlocks, is_article: bool) -> Iterator[bool]:
    """Yield a keep flag per block. Article boundaries count as good, page boundaries as bad."""
    before = _nearest_decided(labelled, is_article)
    after = reversed(list(_nearest_decided(reversed(labelled), is_article)))
    next_labels = [*(label for _, label in labelled[1:]), None]
    for (block, label), left, right, next_label in zip(
        labelled, before, after, next_labels
    ):
        good_neighbours = [neighbour for neighbour, is_good in (left, right) if is_good]
        if label in (_Label.GOOD, _Label.BAD):
            yield label is _Label.GOOD
        elif block.element.tag == "h1":
            yield is_article or right[1]
        elif block.element.tag in HEADING_TAGS:
            # Keep or drop a heading together with the content it introduces.
            is_in_content = left[1] and (
                is_article or block.element.flow is left[0].element.flow
            )
            yield right[1] or (is_in_content and next_label is not _Label.BAD)
        elif len(good_neighbours) == 1:
            yield is_article or label is _Label.NEAR_GOOD or _is_same_flow(
                block, good_neighbours[0]
            )
        else:
            yield bool(good_neighbours)


def _nearest_decided(
    labelled: Iterable[tuple[Block, _Label]], is_boundary_good: bool
) -> Iterator[tuple[Block | None, bool]]:
    """For each block, yield the nearest preceding good or bad block and whether it is good."""
    nearest = None, is_boundary_good
    for block, label in labelled:
        yield nearest
        if label in (_Label.GOOD, _Label.BAD):
            nearest = block, label is _Label.GOOD


def _is_same_flow(block: Block, other: Block) -> bool:
    """Check whether ``block`` shares a text flow with ``other`` and isn't bare page-level text."""
    element = block.element
    is_bare_text = element.tag not in _PROSE_TAGS and element.flow.tag in _PAGE_TAGS
    return element.flow is other.element.flow and not is_bare_text
