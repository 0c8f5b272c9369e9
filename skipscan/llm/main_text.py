"""Extract article text from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Text blocks with the same tag path from the root have the same role in a page. Article paths contain a lot of text and
punctuation, both in total and per block; menu and notice paths contain little. For each page:

1. sum the non-link text length and punctuation count per path;
2. fuse the two sums and their per-block averages into one score, which the page's own labels may lower or raise;
3. smooth the scores over the DOM tree, so that headings and lists inherit from surrounding paragraphs;
4. keep the paths that score within a threshold of the best one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from skipscan.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    parse_page,
    compute_subtree_totals,
)
from skipscan.llm.page_labels import find_boilerplate_elements, find_article_elements
from skipscan.llm.rows import text_bytes
from skipscan.llm.workers import with_computed_columns

# Tags used for text structure rather than page layout.
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dd details dl figure li ol section ul".split()
)

# Sentence and clause punctuation in Latin, Chinese, Arabic and Indic scripts.
_PUNCTUATION = ".,;:!?、。，،।"

_MAX_LINK_DENSITY = 0.6
# Fraction of a score that propagates from a layout element to neighbouring paths.
_SCORE_DECAY = 0.2


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Add the article ``text`` extracted from each page's full ``html``, and its length ``n_chars``.

    Existing columns with these names are replaced. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines in page order. A null page, or one without an article, yields empty
    text. Tied paths are all kept. Rows are processed independently, without a shuffle, in time and memory linear in
    their size, so duplicate rows get the same result and empty input produces empty output.
    """

    def extract(html: bytes) -> tuple[str, int]:
        text = extract_page_text(html.decode(errors="replace"), threshold)
        return text, len(text)

    return with_computed_columns(
        pages, "text string, n_chars long", extract, text_bytes("html")
    )


def extract_page_text(html: str, threshold: float = 0.35) -> str:
    """Return the text of the tag paths whose smoothed score is at least ``threshold`` times the highest score."""
    elements, blocks = parse_page(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    boilerplate = find_boilerplate_elements(elements, blocks)
    blocks = [block for block in blocks if block.element not in boilerplate]
    article_elements, article_weight = find_article_elements(elements, blocks)
    path_ids = _assign_tag_path_ids(elements)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[path_ids[block.box]].append(block)
    candidate_groups = [
        group
        for group in blocks_by_path.values()
        if group[0].box.tag == "h1" or _compute_link_density(group) <= _MAX_LINK_DENSITY
    ]

    raw_scores = Counter()
    for group in candidate_groups:
        score = _compute_fused_score(group) / len(group)
        for block in group:
            raw_scores[block.box] += score * (
                article_weight if block.element in article_elements else 1
            )
    smoothed = _smooth_scores(elements, raw_scores, article_elements)
    scores = [max(smoothed[block.box] for block in group) for group in candidate_groups]
    cutoff = threshold * max(scores, default=0)
    selected_ids = {
        id(block)
        for group, score in zip(candidate_groups, scores)
        if score >= cutoff
        for block in group
    }

    # Keep a heading if the block after it is kept, regardless of where the heading sits in the layout.
    candidate_ids = {id(block) for group in candidate_groups for block in group}
    for block, next_block in reversed(list(zip(blocks, blocks[1:]))):
        if (
            id(next_block) in selected_ids
            and id(block) in candidate_ids
            and block.box.tag in HEADING_TAGS
        ):
            selected_ids.add(id(block))
    return "\n".join(block.text for block in blocks if id(block) in selected_ids)


def _compute_link_density(blocks: Sequence[Block]) -> float:
    return 1 - sum(block.plain_length for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _compute_fused_score(blocks: Sequence[Block]) -> float:
    """Return the square root of the product of a path's text length, punctuation count and their per-block averages."""
    length = 1 + sum(block.plain_length for block in blocks)
    n_punctuation = 1 + sum(
        sum(map(block.text.count, _PUNCTUATION)) * (1 - block.link_share)
        for block in blocks
    )
    return (
        length * n_punctuation * (length / len(blocks)) * (n_punctuation / len(blocks))
    ) ** 0.5


def _assign_tag_path_ids(elements: Sequence[Element]) -> dict[Element, int]:
    """Map each element to a tag path id. Path segments use tag and class, or position for a classless div or td."""
    ids_by_path, path_ids = {}, {None: -1}
    for position, element in enumerate(elements):
        qualifier = element.class_name or (
            position if element.tag in ("div", "td") else ""
        )
        path_ids[element] = ids_by_path.setdefault(
            (path_ids[element.parent], element.tag, qualifier), len(ids_by_path)
        )
    return path_ids


def _smooth_scores(
    elements: Sequence[Element], raw_scores: Counter, article_elements: set[Element]
) -> Counter:
    """Sum all scores at each element, decaying a score once for every layout element it propagates out of.

    Scores propagate without decay inside a detected article and never propagate out of it.
    """
    n_blocks = compute_subtree_totals(elements, Counter(raw_scores.keys()))
    subtree_scores = Counter(raw_scores)
    propagated = Counter()
    for element in reversed(elements[1:]):
        if element in subtree_scores:
            if element in article_elements:
                factor = element.parent in article_elements
            else:
                factor = (
                    1
                    if element.tag in _TEXT_STRUCTURE_TAGS or n_blocks[element] == 1
                    else _SCORE_DECAY
                )
            propagated[element] = subtree_scores[element] * factor
            subtree_scores[element.parent] += propagated[element]
    smoothed = Counter()
    for element in elements:
        if element in subtree_scores:
            smoothed[element] = (
                subtree_scores[element] + smoothed[element.parent] - propagated[element]
            )
    return smoothed
