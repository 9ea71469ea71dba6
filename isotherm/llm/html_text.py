"""Extract the main text of web pages using text-to-tag ratios.

Following Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010), per-line
text-to-tag ratios are smoothed with a Gaussian kernel and clustered to find the content threshold.
Ratios alone misclassify long comments as content and short paragraphs as menus, so this module adds
two steps: link text and boilerplate identified by markup are excluded from character counts, and
the main region is expanded to the boundaries of its enclosing block.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.columns import sizes_to_offsets, iter_slices, text_bytes
from isotherm.llm.html_lines import CONTAINERS, HEADINGS, Block, Line, parse_page

# Minimum fraction of the detected content text that the article block must contain.
_ARTICLE_SHARE = 0.7
_SIGNATURE_CHARS = 60
_ARTICLE_CLASS = re.compile("article|entry|post|story")
_PAGE_BLOCKS = ("html", "body")


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add a `text` column with the article blocks from `html`, in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. `sigma` is the
    smoothing width in lines. Null or boilerplate-only pages produce an empty string. Malformed
    markup is parsed on a best-effort basis. Rows are processed independently, without a shuffle.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_slices(batches):
            texts = [
                extract_article_text(html.decode(errors="replace"), sigma)
                for html in chunk.to_pylist()
            ]
            yield pa.array(texts, pa.string())

    return pages.withColumn("text", extract(text_bytes("html")))


def extract_article_text(html: str, sigma: float = 1.0) -> str:
    lines, blocks = parse_page(html)
    char_counts = np.array([len(line.text) - line.link_chars for line in lines], int)
    is_boilerplate = _detect_boilerplate(lines, blocks, char_counts)
    if articles := _find_declared_articles(lines, ~is_boilerplate):
        is_boilerplate |= ~_build_line_mask(articles, len(lines))
    char_counts[is_boilerplate] = 0
    if not char_counts.any():
        return ""
    is_dense = detect_content_lines(
        char_counts, np.array([line.tags for line in lines]), sigma
    )
    is_text = ~is_boilerplate & ~_detect_link_lists(lines, is_dense)
    if articles:
        char_cumsum = sizes_to_offsets(char_counts * is_dense)
        is_text &= _build_line_mask(
            [max(articles, key=lambda block: _sum_over_block(block, char_cumsum))],
            len(lines),
        )
    else:
        is_text = _infer_article_region(lines, blocks, char_counts * is_dense, is_text)
    return "\n\n".join(line.text for line in compress(lines, is_text))


def detect_content_lines(
    char_counts: np.ndarray, tag_counts: np.ndarray, sigma: float
) -> np.ndarray:
    """Return a mask of lines in the upper cluster of smoothed text-to-tag ratios."""
    # Use a log scale so one very long paragraph doesn't get the others classified as menus.
    smoothed = smooth(np.log1p(char_counts / np.maximum(tag_counts, 1)), sigma) * (
        char_counts > 0
    )
    return smoothed >= cluster_threshold(smoothed)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel at the edges."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted, weights = (
        np.convolve(row, kernel) for row in (values, np.ones(len(values)))
    )
    return (weighted / weights)[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at 0.

    Fixing the centroid prevents a page with only content from being split into two clusters.
    """
    threshold = values.mean() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _detect_boilerplate(
    lines: list[Line], blocks: list[Block], char_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of lines that the markup identifies as boilerplate."""
    char_cumsum = sizes_to_offsets(char_counts)
    title_cumsum = sizes_to_offsets([line.block.tag == "h1" for line in lines])
    is_boilerplate = np.zeros(len(lines), bool)
    for block in (block for block in blocks if block.is_furniture):
        first, end = block.first, block.end
        has_title = _sum_over_block(block, title_cumsum) > 0
        has_most_text = 2 * _sum_over_block(block, char_cumsum) > char_cumsum[-1]
        is_page_wrapper = block.tag in CONTAINERS and has_most_text and end - first > 2
        if has_title and (is_page_wrapper or block.is_declared_content):
            continue
        is_in_article = block.parent.is_declared_content or _ARTICLE_CLASS.search(
            block.classes
        )
        if is_in_article and (has_title or block.tag == "header"):
            # In an article header, keep only the headings.
            is_boilerplate[first:end] |= [
                line.block.tag not in HEADINGS for line in lines[first:end]
            ]
        else:
            is_boilerplate[first:end] = True
    return is_boilerplate


def _detect_link_lists(lines: list[Line], is_dense: np.ndarray) -> np.ndarray:
    """Return a mask of link-heavy lines, excluding headings and single paragraphs in body text."""
    tags = [line.block.tag for line in lines]
    is_link_heavy = np.array(
        [4 * line.link_chars > 3 * len(line.text) for line in lines]
    )
    padded_content = np.pad(is_dense & ~is_link_heavy, 1)
    is_embedded = np.array([tag == "p" for tag in tags]) & (
        is_dense | padded_content[:-2] & padded_content[2:]
    )
    return (
        is_link_heavy
        & ~is_embedded
        & ~(np.array([tag in HEADINGS for tag in tags]) & padded_content[2:])
    )


def _find_declared_articles(lines: list[Line], is_text: np.ndarray) -> list[Block]:
    """Find each title's nearest `article` or `main` ancestor that contains more than the title."""
    line_cumsum = sizes_to_offsets(is_text)
    articles = []
    for title_index in _find_titles(lines, is_text):
        block = lines[title_index].block
        while block and not (
            block.is_declared_content and _sum_over_block(block, line_cumsum) > 1
        ):
            block = block.parent
        if block:
            articles.append(block)
    return articles


def _infer_article_region(
    lines: list[Line], blocks: list[Block], dense_chars: np.ndarray, is_text: np.ndarray
) -> np.ndarray:
    """Infer the article's line mask for a page without explicit article markup."""
    title_indices = _find_titles(lines, is_text)
    is_dense = dense_chars > 0
    heading_indices = title_indices or _find_first_heading(lines, is_text, is_dense)
    is_text = is_text & ~_detect_unmarked_comments(
        lines, blocks, heading_indices, is_text
    )
    sections = _find_titled_sections(lines, blocks, title_indices, is_text & is_dense)
    is_text &= _build_line_mask(sections, len(lines))
    if len(sections) == 1:
        first, end = _find_densest_article(
            lines, blocks, dense_chars * is_text, is_text
        )
        is_text[:first] = is_text[end:] = False
    return is_text


def _detect_unmarked_comments(
    lines: list[Line],
    blocks: list[Block],
    title_indices: list[int],
    is_text: np.ndarray,
) -> np.ndarray:
    """Return a mask of lines in comment threads that the markup does not label.

    A thread is a block that follows the title and its text and has multiple children starting
    with a short line, assumed to be the author's name.
    """
    post_counts = Counter()
    line_cumsum = sizes_to_offsets(is_text)
    for block in blocks[1:] if title_indices else []:
        first_line = lines[block.first]
        has_byline = (
            len(first_line.text) <= _SIGNATURE_CHARS
            and first_line.block.tag not in HEADINGS
        )
        if (
            has_byline
            and block.end - block.first > 1
            and block.tag in ("article", "div", "li")
        ):
            post_counts[block.parent] += 1
    threads = [
        b
        for b in post_counts
        if post_counts[b] > 1
        and line_cumsum[b.first] - line_cumsum[title_indices[-1]] > 1
    ]
    return _build_line_mask(threads, len(lines))


def _find_titled_sections(
    lines: list[Line],
    blocks: list[Block],
    title_indices: list[int],
    is_dense: np.ndarray,
) -> list[Block]:
    """Find the smallest block with a title and body text, plus later siblings of the same class.

    Fall back to the whole page if there is no such block.
    """
    paragraph_cumsum = sizes_to_offsets(
        is_dense & [line.block.tag not in HEADINGS for line in lines]
    )
    title_cumsum = sizes_to_offsets(np.isin(np.arange(len(lines)), title_indices))
    candidates = (
        block
        for block in blocks
        if block.tag in CONTAINERS
        and _sum_over_block(block, title_cumsum)
        and _sum_over_block(block, paragraph_cumsum) > 1
    )
    section = min(
        candidates, key=lambda block: block.end - block.first, default=blocks[0]
    )
    siblings = (
        b for b in blocks if b.parent is section.parent and b.first >= section.end
    )
    return [
        section,
        *(block for block in siblings if section.classes == block.classes != ""),
    ]


def _build_line_mask(blocks: list[Block], num_lines: int) -> np.ndarray:
    mask = np.zeros(num_lines, bool)
    for block in blocks:
        mask[block.first : block.end] = True
    return mask


def _find_densest_article(
    lines: list[Line], blocks: list[Block], dense_chars: np.ndarray, is_text: np.ndarray
) -> tuple[int, int]:
    """Return the line range of the innermost block with most of the content, plus its title."""
    char_cumsum = sizes_to_offsets(dense_chars)
    line_cumsum = sizes_to_offsets(is_text)
    if not char_cumsum[-1]:
        return 0, 0
    containers = [
        block
        for block in blocks
        if block.tag in CONTAINERS
        and _sum_over_block(block, char_cumsum) >= _ARTICLE_SHARE * char_cumsum[-1]
    ]
    declared_articles = [block for block in containers if block.is_declared_content]
    block = (
        declared_articles
        or [b for b in containers if _sum_over_block(b, line_cumsum) > 1]
        or containers
    )[-1]
    first, end = block.first, block.end
    if block.tag in _PAGE_BLOCKS:
        first, end = _expand_dense_range(lines, np.flatnonzero(dense_chars), is_text)
    title_index = max(
        (i for i in _find_titles(lines, is_text) if i < end), default=first
    )
    if title_index < first:
        ancestor = [block for block in containers if block.first <= title_index][-1]
        if (
            ancestor.tag not in _PAGE_BLOCKS
            and line_cumsum[title_index] == line_cumsum[ancestor.first]
        ):
            return (
                title_index,
                _expand_dense_range(
                    lines, np.array([end - 1]), is_text[: ancestor.end]
                )[1],
            )
        if line_cumsum[first] - line_cumsum[title_index] <= 2:
            return title_index, end
    return first, end


def _find_titles(lines: list[Line], is_text: np.ndarray) -> list[int]:
    return [i for i, line in enumerate(lines) if line.block.tag == "h1" and is_text[i]]


def _find_first_heading(
    lines: list[Line], is_text: np.ndarray, is_dense: np.ndarray
) -> list[int]:
    """Find the first heading followed by content, if any, to use as a fallback title."""
    is_heading = is_text & [line.block.tag in HEADINGS for line in lines]
    return np.flatnonzero(is_heading[:-1] & is_dense[1:])[:1].tolist()


def _sum_over_block(block: Block, cumsum: np.ndarray) -> int:
    return cumsum[block.end] - cumsum[block.first]


def _expand_dense_range(
    lines: list[Line], dense_indices: np.ndarray, is_text: np.ndarray
) -> tuple[int, int]:
    """Return the range spanning all dense lines, extended to adjacent paragraphs and headings."""

    def can_include(index: int) -> bool:
        in_bounds = 0 <= index < len(is_text)
        return in_bounds and is_text[index] and lines[index].block.tag not in CONTAINERS

    first = dense_indices[0]
    end = dense_indices[-1] + 1
    while can_include(first - 1):
        first -= 1
    while can_include(end):
        end += 1
    return first, end
