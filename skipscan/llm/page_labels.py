"""Classify page elements as boilerplate (menus, comments, etc.) or article content, based on the page's own markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from skipscan.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    around,
    compute_subtree_totals,
)

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words indicating that a label describes the element's context or topic, as in "has-sidebar" and "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())
# First lines that identify a container as boilerplate.
_BOILERPLATE_TITLE = re.compile(
    r"[0-9 ]*(reader )?(comments?|replies|responses)[0-9 ():]*|advertisement|sponsored|related (articles|posts)",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_MAX_BYLINE_LENGTH = 60
_MIN_MENU_LINKS = 3
# Score multiplier applied for each signal that text is part of the article.
_WEIGHT_PER_SIGNAL = 16


def find_article_elements(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> tuple[set[Element], int]:
    """Return the elements likely to be part of the article, and the weight to apply to their text.

    Two signals are used: having an article tag or label, and containing the headline and body text but no menu.
    """
    with_body = around(
        block.element for block in blocks if block.box.tag not in HEADING_TAGS
    )
    with_headline = (
        around([next((block.box for block in blocks if block.box.tag == "h1"), None)])
        & with_body
    )
    n_links = compute_subtree_totals(
        elements, Counter(block.element for block in blocks if block.link_share == 1)
    )
    candidates = [elem for elem in elements[1:] if elem in with_body]
    articles, mains = (
        [elem for elem in candidates if elem.tag == tag] for tag in ("article", "main")
    )
    containers = [
        elem
        for elem in candidates
        if elem in with_headline and n_links[elem] < _MIN_MENU_LINKS
    ]
    containers = [
        elem
        for elem in containers
        if "header" not in {elem.tag, *_extract_label_words(elem)}
    ]
    roots = [elem for elem in (*articles, *mains) if elem in with_headline][:1]
    roots = (
        roots
        or [
            elem
            for elem in containers
            if not _ARTICLE_WORDS.isdisjoint(_extract_label_words(elem))
        ][-1:]
    )
    weight = _WEIGHT_PER_SIGNAL ** (2 if roots else 1)
    if not roots:
        roots = containers[-1:]
        landmarks = articles or mains
        roots += landmarks if len(landmarks) == 1 or not roots else []
    article_elements = set(roots)
    for element in elements:
        if element.parent in article_elements:
            article_elements.add(element)
    return article_elements, weight


def find_boilerplate_elements(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Return the elements labelled as boilerplate and their descendants. Labels on article wrappers are ignored."""
    lengths = Counter()
    for block in blocks:
        lengths[block.element] += (
            0 if block.box.tag in HEADING_TAGS else block.plain_length
        )
    lengths = compute_subtree_totals(elements, lengths)
    landmarks = (
        [elem for elem in elements if elem.tag == tag]
        for tag in ("main", "article", "h1")
    )
    mains, articles, headlines = map(around, landmarks)
    boilerplate = set()
    in_content = set()
    first_line_matches = _find_boilerplate_by_first_line(elements, blocks) - headlines
    for element in elements:
        if element.tag in ("article", "main") or element.parent in in_content:
            in_content.add(element)
        n_signals = (
            (element in articles)
            + (element in headlines)
            + (2 * lengths[element] > lengths[elements[0]])
        )
        is_wrapper = element in mains or (
            n_signals >= 2 and (element in headlines or element.tag == "form")
        )
        is_flagged = element in first_line_matches or _has_boilerplate_label(
            element, element in in_content
        )
        if element.parent in boilerplate or (is_flagged and not is_wrapper):
            boilerplate.add(element)
    return boilerplate


def _extract_label_words(element: Element) -> set[str]:
    labels = " ".join(
        element.attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    tokenized_labels = (
        [word.lower() for word in _LABEL_WORD.findall(label)] for label in labels
    )
    return {
        word
        for label in tokenized_labels
        if _QUALIFIERS.isdisjoint(label[:-1])
        for word in label
    }


def _has_boilerplate_label(element: Element, is_in_content: bool) -> bool:
    """Check for a boilerplate tag or label. Headers inside the content don't count, since they contain the title."""
    words = _extract_label_words(element) if element.attributes else set()
    is_page_header = (
        "header" in {element.tag, *words}
        and not is_in_content
        and words.isdisjoint(_ARTICLE_WORDS)
    )
    return (
        element.tag in _BOILERPLATE_TAGS
        or is_page_header
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )


def _find_boilerplate_by_first_line(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> set[Element]:
    """Find containers that start with a boilerplate title or belong to a comment thread.

    A comment thread is a group of similar sibling containers that follow body text and each start with a byline.
    """
    first_blocks = {}
    with_byline = set()
    seen_body_text = False
    for block in blocks:
        is_short, element = len(block.text) <= _MAX_BYLINE_LENGTH, block.box
        is_byline = (
            seen_body_text
            and is_short
            and element.tag not in HEADING_TAGS
            and block.text[-1] not in ".?!"
        )
        while element.parent and element not in first_blocks:
            first_blocks[element] = block
            with_byline.update([element] if is_byline else ())
            element = element.parent
        seen_body_text |= not is_short
    n_blocks = compute_subtree_totals(elements, Counter(block.box for block in blocks))
    sibling_groups = defaultdict(set)
    for element in first_blocks:
        if element.tag in ("article", "div", "li"):
            sibling_groups[element.parent, element.tag, element.class_name].add(element)
    threads = (
        posts
        for posts in sibling_groups.values()
        if len(posts) > 1 and posts <= with_byline
    )
    title_matches = {
        element
        for element, first_block in first_blocks.items()
        if _BOILERPLATE_TITLE.fullmatch(first_block.text)
        and (first_block.box.tag in HEADING_TAGS or n_blocks[element] <= 2)
    }
    return title_matches.union(
        *(posts for posts in threads if min(map(n_blocks.get, posts)) > 1)
    )
