"""Correct name-based boilerplate labels using the DOM nesting of a page's lines."""

import re

import numpy as np

from cashcycle.llm.html_lines import SUBHEADINGS, Line

# Boilerplate with these labels often has its own h1, but never wraps the article.
_NON_WRAPPER_NAMES = frozenset(
    "aside banner dialog header masthead modal popup topbar widget".split()
)
# Matches comment section headings in English, German, French and Spanish.
_COMMENT_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:responses?|reply|replies)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def shared_depths(lines: list[Line], index: int) -> np.ndarray:
    """Return the number of ancestor blocks each line shares with the line at ``index``."""
    adjacent_depths = np.array([line.shared_depth for line in lines])
    above = np.minimum.accumulate(adjacent_depths[index:0:-1])[::-1]
    below = np.minimum.accumulate(adjacent_depths[index + 1 :])
    return np.concatenate([above, [lines[index].place.depth], below])


def unmark_page_wrappers(lines: list[Line]) -> list[Line]:
    """Remove boilerplate labels from elements that contain the headline and most of the text.

    Some sites wrap the whole page in a form or in an element such as ``content-sidebar-wrap``.
    """
    headlines = [index for index, line in enumerate(lines) if line.place.block == "h1"]
    if not headlines or not lines[headlines[-1]].place.furniture:
        return lines
    common_depths = shared_depths(lines, headlines[-1])
    cum_chars = np.bincount(
        common_depths, [len(line.text) - line.link_chars for line in lines]
    ).cumsum()
    wrapper_depths = np.minimum(
        common_depths, np.argmax(2 * cum_chars >= cum_chars[-1])
    )
    is_wrapper_only = [
        line.place.furniture_depth <= depth
        for line, depth in zip(lines, wrapper_depths)
    ]
    wrapper_labels = {
        label
        for i in np.flatnonzero(is_wrapper_only)
        for label in lines[i].place.furniture
    }
    if wrapper_labels & _NON_WRAPPER_NAMES:
        return lines

    def remove_wrapper_labels(
        labels: frozenset[str], wrapper_only: bool
    ) -> frozenset[str]:
        return frozenset() if wrapper_only else labels - wrapper_labels or labels

    return [
        _with_boilerplate_labels(
            line, remove_wrapper_labels(line.place.furniture, wrapper_only)
        )
        for line, wrapper_only in zip(lines, is_wrapper_only)
    ]


def mark_comment_threads(lines: list[Line]) -> list[Line]:
    """Label elements that start with a heading like "3 comments" as boilerplate, ignoring names."""
    labelled, thread_depth = [], 0
    for line in lines:
        if line.shared_depth < thread_depth:
            thread_depth = 0
        if not thread_depth and _starts_comment_thread(line):
            thread_depth = line.place.depth - 1
        labelled.append(
            _with_boilerplate_labels(line, frozenset({"comments"}))
            if thread_depth
            else line
        )
    return labelled


def _starts_comment_thread(line: Line) -> bool:
    ctx = line.place
    if ctx.block not in SUBHEADINGS or ctx.container in (ctx.article, ctx.main):
        return False
    return line.shared_depth < ctx.depth - 1 and bool(
        _COMMENT_HEADING.fullmatch(line.text)
    )


def _with_boilerplate_labels(line: Line, labels: frozenset[str]) -> Line:
    return line._replace(place=line.place._replace(furniture=labels))
