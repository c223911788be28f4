"""Main text extraction from web pages using two-pass, rule-based block classification.

The first pass classifies each block by length, stop word density and link density. The second resolves blocks that are
too short to classify from their nearest good or bad neighbours (Pomikálek, "Removing boilerplate and
duplicate content from web corpora", 2011). Ads and reader comments also look like prose, so both passes consider
whether a block is in the article, in a boilerplate element, or elsewhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame

from coverlake.llm.html_blocks import (
    COMMENTS_CAPTION,
    HEADINGS,
    TEXT_TAGS,
    Block,
    Element,
    Page,
)
from coverlake.llm.tasks import map_texts
from coverlake.llm.words import STOP_WORDS

# To be kept, a LIKELY block needs one GOOD neighbour and a SHORT block needs two.
GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

_LANDMARKS = ("article", "main")
_ROOT_TAGS = ("", "html", "body")
_SENTENCE_ENDS = (".", "!", "?", "。")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in code points."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def stop_density(self, text: str) -> float:
        words = text.lower().replace(",", "").replace(".", "").split(" ")
        return sum(map(self.stop_words.__contains__, words)) / len(words)

    def classify(self, block: Block, stop_density: float, in_article: bool) -> str:
        if block.link_density > (
            self.max_link_density_in_article if in_article else self.max_link_density
        ):
            is_sentence = (
                block.element.tag == "p"
                and block.link_density < 1
                and block.text.endswith(_SENTENCE_ENDS)
            )
            return (
                LIKELY
                if in_article and (is_sentence or block.element.tag == "h1")
                else BAD
            )
        if (
            len(block.text) >= self.long_length
            and stop_density >= self.high_stop_density
        ):
            return GOOD
        if in_article:
            return LIKELY
        if len(block.text) < self.short_length:
            return BAD if block.link_density or "©" in block.text else SHORT
        return (
            LIKELY
            if stop_density >= self.low_stop_density and "©" not in block.text
            else BAD
        )


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), *, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in order, one per line. Requires no shuffle.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty pages and pages without
    an article yield an empty string. Malformed HTML is parsed best-effort, and pages are never truncated. Ties between
    equally long articles go to the first. Duplicate rows get the same text, and empty input returns no rows.
    Other columns pass through, except that an existing ``text`` column is overwritten.
    """
    text = map_texts(
        lambda batch: [parse_main_text(page, rules) for page in batch.to_pylist()],
        html_column,
        pa.string(),
    )
    return pages.withColumn("text", text)


def parse_main_text(source: str, rules: BlockRules = BlockRules()) -> str:
    page = Page(source.removeprefix("\N{BYTE ORDER MARK}"))
    headline = _find_headline(page)
    page.blocks = list(_drop_reader_comments(page.blocks, headline, rules))
    boilerplate = _find_boilerplate(page, headline, rules)
    scope, article = _find_article_elements(
        page,
        [block for block in page.blocks if block.element not in boilerplate],
        headline,
        rules,
    )
    # Remove boilerplate inside the article so that the blocks on either side of it become neighbours.
    candidates = scope - (article & boilerplate)
    blocks = [block for block in page.blocks if block.element in candidates]

    article_mask = [block.element in article for block in blocks]
    densities = [rules.stop_density(block.text) for block in blocks]
    prose_mask = (
        in_article and len(block.text) >= rules.short_length
        for in_article, block in zip(article_mask, blocks)
    )
    if max(compress(densities, prose_mask), default=0) < rules.low_stop_density:
        # The stop word list does not cover the article's language, so stop word density is uninformative.
        densities = [rules.high_stop_density] * len(blocks)
    labels = [
        (
            BAD
            if block.element in boilerplate
            else rules.classify(block, density, in_article)
        )
        for block, density, in_article in zip(blocks, densities, article_mask)
    ]
    return "\n".join(
        block.text
        for block in compress(
            blocks, _classify_by_context(labels, blocks, article_mask)
        )
    )


def _classify_by_context(
    labels: list[str], blocks: list[Block], article_mask: list[bool]
) -> list[bool]:
    """Run the second pass and return a mask of the blocks to keep.

    Article boundaries count as good neighbours for blocks inside the article. Page boundaries count as bad ones.
    """

    def scan_for_good_neighbours(indices: range) -> dict[int, bool]:
        has_good_neighbour = {}
        is_good = False
        prev_in_article = False
        for index in indices:
            has_good_neighbour[index] = is_good = (
                is_good or article_mask[index] and not prev_in_article
            )
            is_good = {GOOD: True, BAD: False}.get(labels[index], is_good)
            prev_in_article = article_mask[index]
        return has_good_neighbour

    good_before = scan_for_good_neighbours(range(len(labels)))
    good_after = scan_for_good_neighbours(range(len(labels))[::-1])

    def should_keep(index: int) -> bool:
        tag = blocks[index].element.tag
        label = labels[index]
        if label in (GOOD, BAD):
            return label == GOOD
        if tag in HEADINGS and not (tag == "h1" and article_mask[index]):
            return good_after[index]
        return (
            good_before[index] or good_after[index]
            if label == LIKELY
            else good_before[index] and good_after[index]
        )

    return [should_keep(index) for index in range(len(labels))]


def _find_headline(page: Page) -> Element | None:
    """Return the longest heading that starts or ends the title, else the first ``h1``, preferring non-boilerplate."""
    non_header_boilerplate = _with_descendants(
        page, lambda element: bool(element.furniture - {"header"})
    )
    boilerplate = _with_descendants(page, lambda element: bool(element.furniture))
    in_landmark = _with_descendants(page, lambda element: bool(element.landmark))

    def title_match_length(block: Block) -> int:
        return (
            len(block.text)
            if page.title.startswith(block.text) or page.title.endswith(block.text)
            else 0
        )

    def rank_key(b: Block) -> tuple:
        return (
            b.element not in non_header_boilerplate,
            b.element in in_landmark,
            title_match_length(b),
            b.element not in boilerplate,
        )

    candidates = [
        b
        for b in page.blocks
        if b.element.tag == "h1" or b.element.tag in HEADINGS and title_match_length(b)
    ]
    return max(candidates, key=rank_key).element if candidates else None


def _drop_reader_comments(
    blocks: list[Block], headline: Element | None, rules: BlockRules
) -> Iterator[Block]:
    """Drop comment headings that follow the article's first prose block, along with the sections they introduce."""
    comments_heading = None
    skip_until = 0
    seen_prose = False
    for index, block in enumerate(blocks):
        element = block.element
        if element is headline:
            skip_until, seen_prose = 0, False
        elif element.tag not in HEADINGS:
            seen_prose = (
                seen_prose or _non_link_text_length(block) >= rules.short_length
            )
        elif (
            seen_prose
            and not block.link_density
            and COMMENTS_CAPTION.fullmatch(block.text)
        ):
            comments_heading = element
            section = element.parent
            if (
                section.end == index + 1
                and not section.landmark
                and section.furniture <= {"header"}
            ):
                section = section.parent
            skip_until = max(skip_until, section.end)
        elif (
            comments_heading
            and element.parent is comments_heading.parent
            and element.tag <= comments_heading.tag
        ):
            skip_until = 0
        if index >= skip_until:
            yield block


def _find_boilerplate(
    page: Page, headline: Element | None, rules: BlockRules
) -> set[Element]:
    """Return boilerplate elements and their descendants, excluding main content wrappers and the headline."""
    prose_lengths = _sum_by_subtree(
        page,
        (
            (b.element, _non_link_text_length(b))
            for b in page.blocks
            if len(b.text) >= rules.short_length
        ),
    )
    main_counts = _sum_by_subtree(
        page, ((element, 1) for element in page.elements if element.landmark == "main")
    )
    headline_path = _get_self_and_ancestors(headline)
    headline_ancestors = set(headline_path)
    article_ancestors = set(dropwhile(lambda e: e.landmark != "article", headline_path))

    def is_content_wrapper(element: Element) -> bool:
        prose_ratio = prose_lengths[element] / max(prose_lengths[page.elements[0]], 1)
        if (
            element.tag == "form"
            and prose_ratio > 0.9
            and prose_lengths[element] >= rules.long_length
        ):
            return True
        return (
            element in main_counts
            or element in article_ancestors
            or element in headline_ancestors
            and prose_ratio > 0.5
        )

    # Articles nested in an article that has its own prose are treated as comments or teasers.
    in_article = _with_descendants(page, lambda element: element.landmark == "article")
    nested_articles = {
        e
        for e in in_article - headline_ancestors
        if e.landmark == "article" and e.parent in in_article
    }
    if nested_articles:
        outer_body = in_article - _with_descendants(
            page, lambda e: e in nested_articles or e.tag in ("header", *HEADINGS)
        )
        if not any(
            block.element in outer_body
            and _non_link_text_length(block) >= rules.long_length
            for block in page.blocks
        ):
            nested_articles = set()

    def is_boilerplate(element: Element) -> bool:
        return (
            element in nested_articles
            or bool(element.furniture)
            and not is_content_wrapper(element)
        )

    boilerplate = _with_descendants(page, is_boilerplate)
    boilerplate -= {
        element
        for element in in_article & boilerplate
        if _is_section_heading(element, boilerplate)
    }
    # Keep a headline in the article's own header. A site header is a top-level element or contains navigation links.
    boilerplate_ancestors = [
        element for element in headline_path if element in boilerplate
    ]
    if boilerplate_ancestors and all(
        element.furniture <= {"header"} for element in boilerplate_ancestors
    ):
        header = _with_descendants(
            page, lambda element: element is boilerplate_ancestors[-1]
        )
        has_links = any(
            block.link_density for block in page.blocks if block.element in header
        )
        if any(e.landmark for e in headline_path) or not (
            has_links or boilerplate_ancestors[-1].parent.tag in _ROOT_TAGS
        ):
            boilerplate.discard(headline)
    return boilerplate


def _is_section_heading(element: Element, boilerplate: set[Element]) -> bool:
    """Return whether the element is a heading in the ``header`` of a non-boilerplate section."""
    header = element.parent
    if (
        element.tag not in HEADINGS
        or element.furniture
        or header.furniture != {"header"}
    ):
        return False
    return header.parent.tag == "section" and header.parent not in boilerplate


def _find_article_elements(
    page: Page, blocks: list[Block], headline: Element | None, rules: BlockRules
) -> tuple[set[Element], set[Element]]:
    """Return the candidate article elements and the subset identified as the article.

    Without a suitable landmark, candidates come from a subtree around the headline, and the article is the part that
    contains most of their text.
    """
    root = page.elements[0]
    headline_path = _get_self_and_ancestors(headline)
    text_lengths = _sum_by_subtree(
        page, ((b.element, _non_link_text_length(b)) for b in blocks)
    )
    headline_ancestors = set(headline_path)
    for landmark in _LANDMARKS:
        candidates = [
            element
            for element in page.elements
            if element.landmark == landmark and text_lengths[element]
        ]
        best = max(
            candidates,
            key=lambda element: (element in headline_ancestors, text_lengths[element]),
            default=None,
        )
        if best and (
            best in headline_ancestors
            or landmark == "main"
            or 4 * text_lengths[best] >= text_lengths[root]
        ):
            article = _with_descendants(
                page, lambda element: element in (best, headline)
            )
            return article, article

    threshold = text_lengths[headline] + min(
        text_lengths[root] / 6, 2 * rules.long_length
    )
    scope_root = (
        next((e for e in headline_path if text_lengths[e] > threshold), root)
        if text_lengths[headline]
        else root
    )
    scope = _with_descendants(page, lambda element: element is scope_root)
    signature_lengths = Counter()
    for block in blocks:
        if block.element in scope:
            signature_lengths[
                _element_signature(block.element)
            ] += _non_link_text_length(block)
    return scope, (
        scope
        & _find_body_elements(
            page, max(signature_lengths, key=signature_lengths.get), headline
        )
        if any(signature_lengths.values())
        else set()
    )


def _find_body_elements(
    page: Page, signature: tuple, headline: Element | None
) -> set[Element]:
    """Return elements matching ``signature``, plus text and boilerplate elements in the same or similar sections."""
    parent = signature[0]
    match_siblings = parent and (parent.style or parent.tag == "section")
    scope = _with_descendants(
        page,
        lambda e: e is parent
        or e is headline
        or bool(match_siblings)
        and _element_signature(e) == _element_signature(parent),
    )
    in_nested_div = _with_descendants(
        page, lambda element: element.tag == "div" and element.parent in scope
    )
    neighbours = {
        element
        for element in scope
        if element.furniture
        or element.tag in TEXT_TAGS
        and element not in in_nested_div
    }
    return neighbours | {
        element
        for element in page.elements
        if _element_signature(element) == signature or element is headline
    }


def _get_self_and_ancestors(element: Element | None) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.style


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * max(1 - block.link_density, 0)


def _sum_by_subtree(
    page: Page, element_values: Iterable[tuple[Element, float]]
) -> Counter:
    """Sum the values over each element and its descendants."""
    totals = Counter()
    for element, value in element_values:
        totals[element] += value
    for element in reversed(page.elements):
        if element in totals and element.parent:
            totals[element.parent] += totals[element]
    return totals


def _with_descendants(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements matching ``predicate`` and all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected
