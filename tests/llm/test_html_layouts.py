"""Tests for content extraction on synthetic pages with known article text in several layouts."""

import html
import math
import random

import numpy as np
import pytest

from cashcycle.llm.html_lines import parse_page_lines
from cashcycle.llm.html_text import (
    select_content_lines,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.support import prose, words

LAYOUTS = {
    "landmarks": """<header><nav>{menu}</nav></header><main><article>{story}</article></main>
        <aside>{teasers}</aside><footer>{imprint}</footer>""",
    "class_names": """<div class="menu">{menu}</div><div class="sidebar">{teasers}</div>
        <div class="entry">{story}</div><div id="footer">{imprint}</div>""",
    "bare_divs": """<div>{menu}</div><div><div>{story}</div><div>{teasers}</div></div>
        <div>{imprint}</div>""",
    "table": """<table><tr><td colspan="2">{menu}</td></tr><tr><td>{teasers}</td><td>{story}</td>
        </tr><tr><td colspan="2">{imprint}</td></tr></table>""",
}


def generate_page_and_article(layout, seed):
    rng = random.Random(seed)

    def make_link(text):
        return f'<a href="/{rng.randrange(999)}">{text}</a>'

    def add_markup(text):
        formatters = [str] * 30 + [make_link, "<b>{}</b>".format, "{}\n ".format]
        return " ".join(
            rng.choice(formatters)(html.escape(word)) for word in text.split()
        )

    def make_phrase(n_words):
        return " ".join(words(rng.random(), n_words)).capitalize()

    article = [("h1", f"{make_phrase(3)} & {make_phrase(2)}")]
    for section in range(rng.randint(1, 3)):
        article += [("h2", make_phrase(2))] if section else []
        article += [("p", prose(rng.random(), rng.randint(2, 8))) for _ in range(3)]
    parts = {
        "story": "".join(f"<{tag}>{add_markup(text)}</{tag}>" for tag, text in article),
        "menu": f"<ul>{''.join(f'<li>{make_link(make_phrase(1))}</li>' for _ in range(6))}</ul>",
        "teasers": "".join(
            f"<div>{make_link(make_phrase(4))} <i>{n} min</i></div>" for n in range(4)
        ),
        "imprint": f"&copy; {make_phrase(2)} | {make_link('Imprint')} | {make_link('Privacy')}",
    }
    page = f"<html><body>{LAYOUTS[layout].format(**parts)}</body></html>"
    return page, [text for _, text in article]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    for seed in range(200):
        page, article = generate_page_and_article(layout, seed)
        assert [
            line.text for line in select_content_lines(parse_page_lines(page))
        ] == article


@pytest.mark.parametrize("sigma", [0.5, 1.0, 2.5])
def test_gaussian_smooth_matches_per_line_weighted_mean(sigma):
    for size in range(1, 30):
        ratios = np.random.default_rng(size).exponential(50, size)
        expected = []
        for i in range(size):
            window = [j for j in range(size) if abs(j - i) <= math.ceil(3 * sigma)]
            weights = [math.exp(-((j - i) ** 2) / (2 * sigma**2)) for j in window]
            expected.append(np.average(ratios[window], weights=weights))
        assert gaussian_smooth(ratios, sigma) == pytest.approx(expected)


def test_two_means_threshold_is_lowest_fixed_point():
    for size in range(1, 200):
        ratios = np.sort(np.random.default_rng(size).exponential(50, size))
        midpoints = [ratios[split:].mean() / 2 for split in range(size)]
        fixed_points = [
            threshold
            for split, threshold in enumerate(midpoints)
            if (ratios < threshold).sum() == split
        ]
        assert two_means_threshold(ratios) == pytest.approx(min(fixed_points))
