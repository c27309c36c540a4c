"""Main content extraction from web pages using the text-to-tag ratio.

Articles have a high text-to-tag ratio, while boilerplate has a low one. Each line's ratio is
smoothed over its neighbours, and the lines are clustered into dense and sparse groups. The densest
region is then expanded to its enclosing element so that the headline and short paragraphs are
retained.
"""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.execution import evaluate_once
from riskloom.llm.columns import sanitize_text
from riskloom.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines
from riskloom.llm.workers import batch_udf

SMOOTHING_SIGMA = 1.0

# Score multiplier applied for each article signal, such as a preceding headline.
_ARTICLE_WEIGHT = 8
# Maximum distance in lines from a headline to its article, allowing for a byline or date.
_MAX_HEADLINE_DISTANCE = 4
# Containers that span the whole page.
_PAGE_TAGS = ("", "body", "html")
# Comment section headings in English, French, German and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?i)[\d\W]*(readers?'? )?(comments?|commentaires?|kommentare?|comentarios?)[\d\W]*"
)


def gaussian_smooth(values: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Flag values above the two-cluster split that minimizes within-cluster variance (Otsu)."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    n_below = np.arange(1, len(values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_below * (len(values) - n_below)
    )
    return values >= sorted_values[between_variance.argmax() + 1]


def _ranges_to_mask(ranges: Iterable[tuple[int, int]], line_count: int) -> np.ndarray:
    depth_deltas = np.zeros(line_count + 1, int)
    for start, end in ranges:
        depth_deltas[start] += 1
        depth_deltas[end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _find_boilerplate_ranges(
    lines: list[Line], elements: list[Element], prose_chars: np.ndarray
) -> Iterable[tuple[int, int]]:
    """Yield the line ranges that the page marks as menus, notices, comments or other boilerplate.

    A form, or an element with a class such as "with-sidebar", is kept as a layout wrapper if it
    contains the main element, or both the headline and most of the text.
    """
    main_ancestors = set()
    headline_ancestors = set()
    char_offsets = np.append(0, prose_chars.cumsum())
    for element in reversed(elements):
        if element.is_main or element in main_ancestors:
            main_ancestors.add(element.parent)
        if element.tag == "h1" or element in headline_ancestors:
            headline_ancestors.add(element.parent)
        if element.is_furniture:
            has_most_text = (
                2 * (char_offsets[element.end] - char_offsets[element.start])
                > char_offsets[-1]
            )
            is_layout = element in main_ancestors or (
                element in headline_ancestors and has_most_text
            )
            if not (is_layout and element.container is element):
                yield element.start, element.end
    for i, (text, _, _, element) in enumerate(lines):
        if (
            element.tag in HEADING_TAGS
            and element.tag != "h1"
            and _COMMENTS_HEADING.fullmatch(text)
        ):
            yield i, element.container.end


def _find_densest_container(
    lines: list[Line], prose_chars: np.ndarray, is_dense: np.ndarray
) -> tuple[Element, Counter]:
    """Return the most likely article container and the dense text length of each container."""
    dense_chars = Counter()
    for i in np.flatnonzero(is_dense):
        dense_chars[lines[i].element.container] += prose_chars[i]
    text_elements = [lines[i].element for i in np.flatnonzero(prose_chars)]
    headlined_containers = {
        curr.container for prev, curr in pairwise(text_elements) if prev.tag == "h1"
    }

    def score_container(container: Element) -> int:
        landmark = container.landmark
        signals = (
            container in headlined_containers,
            landmark,
            landmark and landmark.is_article,
        )
        return dense_chars[container] * _ARTICLE_WEIGHT ** sum(map(bool, signals))

    return max(dense_chars, key=score_container), dense_chars


def _template_signature(element: Element) -> tuple:
    """Return a key shared by neighbouring elements rendered from the same template."""
    parent = element.parent
    return element.signature, parent and parent.signature, parent and parent.parent


def _expand_article_range(
    best: Element, dense_chars: Counter, lines: list[Line], is_menu: np.ndarray
) -> range:
    """Return the line range covering ``best`` and any containers that continue its text."""
    if best.landmark and (best.landmark.is_article or best.tag == "section"):
        return range(best.landmark.start, best.landmark.end)
    containers = {line.element.container for line in lines}
    parts = [
        part
        for part in containers
        if _template_signature(part) == _template_signature(best)
    ]
    if not best.signature[1]:
        # With no CSS class, match paragraphs to paragraphs and multi-line parts to dense ones.
        is_paragraph = best.end - best.start == 1
        parts = [part for part in parts if is_paragraph == (part.end - part.start == 1)]
        parts = [part for part in parts if is_paragraph or part in dense_chars]
    outer = best.parent and best.parent.container
    if (
        outer in dense_chars
        and outer.tag not in _PAGE_TAGS
        and not any(is_menu[outer.start : outer.end])
    ):
        parts.append(outer)
    return range(min(part.start for part in parts), max(part.end for part in parts))


def _is_article_headline(
    headline: Element, best: Element, article_range: range
) -> bool:
    """Check whether a headline just above an article is its title rather than the site name."""
    ancestor, in_header = headline, False
    while ancestor.end < best.end:
        ancestor, in_header = ancestor.parent, in_header or ancestor.is_header
    is_masthead = in_header and ancestor.start == 0
    return (
        article_range.start - headline.start <= _MAX_HEADLINE_DISTANCE
        and not is_masthead
    )


def _find_longest_non_menu_range(prose_chars: np.ndarray, is_menu: np.ndarray) -> range:
    """Split the lines at menus and return the range with the most text."""
    segment_ids = is_menu.cumsum()
    line_indices = np.flatnonzero(
        segment_ids == np.bincount(segment_ids, prose_chars).argmax()
    )
    return range(line_indices[0], line_indices[-1] + 1)


def extract_article_text(html: str) -> str:
    """Return a page's article text, one block per line, or an empty string if there is none."""
    lines, elements = parse_lines(html)
    total_chars = np.array([len(line.text) for line in lines], int)
    is_headline = np.array([line.element.tag == "h1" for line in lines], bool)
    link_chars = np.array([line.link_chars for line in lines], int) * ~is_headline
    is_link = 3 * link_chars > 2 * total_chars
    prose_chars = np.where(is_link, 0, total_chars - link_chars)
    is_content = ~_ranges_to_mask(
        _find_boilerplate_ranges(lines, elements, prose_chars), len(lines)
    )
    in_header = _ranges_to_mask(
        ((elem.start, elem.end) for elem in elements if elem.is_header), len(lines)
    )
    # A header may belong to the article, so exclude it from scoring but not from the output.
    prose_chars *= is_content & (is_headline | ~in_header)
    if not (is_text := (prose_chars > 0) & ~in_header).any():
        return ""

    ratios = np.zeros(len(lines))
    ratios[is_content] = gaussian_smooth(
        np.log1p(prose_chars / [line.tags for line in lines])[is_content]
    )
    is_dense = upper_cluster_mask(ratios) | (ratios == ratios[is_text].max())
    # Treat an isolated link within dense text as a paragraph, and other links as a menu.
    is_menu = (
        is_content
        & is_link
        & ~(is_dense & (np.convolve(is_link, [1, 0, 1])[1:-1] == 0))
    )
    best, dense_chars = _find_densest_container(lines, prose_chars, is_dense & is_text)
    if best.tag in _PAGE_TAGS:
        line_indices = [
            i
            for i in _find_longest_non_menu_range(prose_chars, is_menu)
            if not in_header[i]
        ]
    else:
        line_indices = _expand_article_range(best, dense_chars, lines, is_menu)
        headline_idx = np.flatnonzero(
            (is_headline & is_content)[: line_indices.stop]
        ).max(initial=-1)
        if 0 <= headline_idx < line_indices.start and _is_article_headline(
            lines[headline_idx].element, best, line_indices
        ):
            line_indices = range(headline_idx, line_indices.stop)
    return "\n".join(
        lines[i].text for i in line_indices if is_content[i] and not is_menu[i]
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add ``output_col`` with the article text of the full page, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``<br>`` ends a block. Null, empty and article-less pages yield an empty string.
    Malformed markup is parsed on a best-effort basis, and duplicate rows are preserved. There is
    no shuffle, and each task parses one page at a time.
    """

    @batch_udf("string")
    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py()) for page in batch),
            pa.string(),
            size=len(batch),
        )

    return pages.withColumn(
        output_col, evaluate_once(extract_batch(sanitize_text(html_col)))
    )
