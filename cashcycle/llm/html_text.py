"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Content has a high text-to-tag ratio, while menus have a low one. Ratios are computed per line,
smoothed with a Gaussian kernel, and thresholded by two-means clustering. Regions containing dense
lines are then selected, so an article keeps its headings and short paragraphs. Dense regions
outside the headline's element, such as a long notice, are excluded.
"""

from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length

from cashcycle.llm.blocks import map_texts
from cashcycle.llm.corpus import read_corpus, with_spark_defaults
from cashcycle.llm.html_furniture import (
    shared_depths,
    mark_comment_threads,
    unmark_page_wrappers,
)
from cashcycle.llm.html_lines import HEADINGS, Line, DomContext, parse_page_lines

SMOOTHING_LINES = 1.0
# A paragraph with at least this many links and no other words is treated as a menu.
_MENU_LINK_THRESHOLD = 3
# Multiplier applied to the text-to-tag ratio of suspected boilerplate.
_SUSPECTED_BOILERPLATE_WEIGHT = 0.75
# Maximum number of lines by which a headline in a separate region may precede the first dense line.
_HEADLINE_LEAD = 3
# Maximum number of dense lines in an article's lead when its body is in a separate element.
_LEAD_LINES = 2


def extract_main_text(html: Column | str, sigma: float = SMOOTHING_LINES) -> Column:
    """Extract a full page's content blocks in document order, joined by blank lines.

    Character references are decoded, and whitespace within a block (including ``<br>``) collapses
    to a single space. Malformed or truncated markup is parsed on a best-effort basis. Null, empty
    and boilerplate-only pages return an empty string.
    """

    def extract(pages: pa.Array) -> pa.Array:
        selected = (
            select_content_lines(parse_page_lines(page), sigma)
            for page in pages.to_pylist()
        )
        return pa.array(
            ["\n\n".join(line.text for line in lines) for lines in selected],
            pa.string(),
        )

    return map_texts(html, lambda: extract, "STRING")


def extract_pages(pages: DataFrame, sigma: float = SMOOTHING_LINES) -> DataFrame:
    """Replace ``html`` with ``text`` from :func:`extract_main_text` and its length, ``n_chars``.

    Existing columns with those names are overwritten; other columns pass through, including nulls.
    No shuffle is needed. Duplicate rows are preserved, and empty input produces empty output.
    """
    extracted = pages.withColumn("text", extract_main_text("html", sigma)).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def select_content_lines(
    lines: list[Line], sigma: float = SMOOTHING_LINES
) -> list[Line]:
    """Return the lines of regions that contain dense text. Equally dense regions are all kept."""
    lines = mark_comment_threads(unmark_page_wrappers(lines))
    # Links in a list or table are content if it also has plain text; otherwise they form a menu.
    text_lists = {line.place.listing for line in lines if line.is_plain} - {0}
    candidates = {
        i: line
        for i, line in enumerate(lines)
        if _is_content_candidate(line, text_lists)
    }
    ratios = np.array(
        [_text_to_tag_ratio(line) * (i in candidates) for i, line in enumerate(lines)]
    )
    if not ratios.any():
        return []
    # Smoothing should dampen an isolated long line, but not boost a short line next to an article.
    density = np.minimum(ratios, gaussian_smooth(ratios, sigma))
    dense = np.flatnonzero(density >= two_means_threshold(density))
    headlines = [line.place for line in candidates.values() if line.place.block == "h1"]

    semantic_dense = _select_in_semantic_tags(lines, dense, headlines)
    dense = (
        semantic_dense
        if len(semantic_dense)
        else _select_near_headline(lines, ratios, dense)
    )
    seeds = [lines[index].place for index in dense]
    regions = {ctx.container for ctx in seeds} | {ctx.article for ctx in seeds} - {0}
    # Include the headline's semantic element, however short, without displacing dense text.
    headline_regions = [ctx.article for ctx in headlines if ctx.article]
    headline_regions += [
        ctx.container for ctx in headlines if ctx.main and not len(semantic_dense)
    ]
    regions.update(headline_regions[:1])
    allowed_suspect_regions = {0, *(ctx.doubted for ctx in seeds)}

    def is_content(index: int, ctx: DomContext) -> bool:
        if ctx.doubted not in allowed_suspect_regions:
            return False
        lookback = _HEADLINE_LEAD if ctx.block == "h1" else 0
        in_dense_span = dense[0] - lookback <= index <= dense[-1] and (
            ratios[index] or ctx.listing
        )
        in_seed_scope = not len(semantic_dense) or ctx.main == seeds[0].main != 0
        in_article = ctx.article and ctx.article in regions
        return bool(
            ctx.container in regions or in_article or in_dense_span and in_seed_scope
        )

    return [line for index, line in candidates.items() if is_content(index, line.place)]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalising the weights at the boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (weighted / weights)[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the threshold between the low and high clusters.

    The low centroid is fixed at 0, so an entire page can be classified as content.
    """
    threshold, n_high = values.mean() / 2, 0
    while len(high := values[values >= threshold]) != n_high:
        threshold, n_high = high.mean() / 2, len(high)
    return threshold


def _select_in_semantic_tags(
    lines: list[Line], dense: np.ndarray, headlines: list[DomContext]
) -> np.ndarray:
    """Return the indices of dense lines inside ``<article>``, falling back to ``<main>``.

    A tag qualifies if it contains most of the dense text and a headline (if the page has any).
    The result is empty if neither tag qualifies.
    """
    chars = np.array([len(lines[index].text) for index in dense])
    for get_region in (attrgetter("article"), attrgetter("main")):
        is_inside = np.array([get_region(lines[index].place) > 0 for index in dense])
        passes_headline_check = not headlines or any(map(get_region, headlines))
        if passes_headline_check and 2 * chars[is_inside].sum() > chars.sum():
            return dense[is_inside]
    return dense[:0]


def _select_near_headline(
    lines: list[Line], ratios: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Return the indices of dense lines in the smallest element with the headline and a body.

    Dense lines in containers with a matching signature are included too. A body has more dense
    lines than a lead, or has several that make up most of the dense text. All dense lines are kept
    if the page does not have exactly one headline.
    """
    headlines = [
        index for index in np.flatnonzero(ratios) if lines[index].place.block == "h1"
    ]
    prose = np.setdiff1d(dense, headlines)
    if len(headlines) != 1 or len(prose) <= _LEAD_LINES:
        return dense
    common_depths = shared_depths(lines, headlines[0])
    nearest_first = prose[np.argsort(-common_depths[prose], kind="stable")]
    cum_chars = np.cumsum([len(lines[index].text) for index in nearest_first])
    n_body = (
        _LEAD_LINES
        if 2 * cum_chars[_LEAD_LINES - 1] > cum_chars[-1]
        else _LEAD_LINES + 1
    )
    is_inside = common_depths[dense] >= common_depths[nearest_first[n_body - 1]]
    signatures = {lines[index].place.look for index in dense[is_inside]} - {""}
    return dense[is_inside | [lines[index].place.look in signatures for index in dense]]


def _text_to_tag_ratio(line: Line) -> float:
    """Return non-link characters per tag, down-weighted for suspected boilerplate."""
    weight = _SUSPECTED_BOILERPLATE_WEIGHT if line.place.doubted else 1.0
    return weight * max(len(line.text) - line.link_chars, 0) / max(line.n_tags, 1)


def _is_content_candidate(line: Line, text_lists: set[int]) -> bool:
    ctx = line.place
    if ctx.furniture:
        # An article's own header contains its headline.
        in_semantic_tag = bool(ctx.article or ctx.main)
        return ctx.furniture == {"header"} and ctx.block in HEADINGS and in_semantic_tag
    is_prose = (
        ctx.block in HEADINGS
        or ctx.block == "p"
        and line.n_links < _MENU_LINK_THRESHOLD
    )
    return line.is_plain or is_prose or ctx.listing in text_lists


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page, without menus, adverts, comments or markup."""
    return extract_pages(with_spark_defaults(read_corpus(spark, data_dir, "pages")))
