"""Tests for main content extraction from HTML. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from cashcycle.llm import html_text
from cashcycle.llm.html_lines import parse_page_lines
from cashcycle.llm.html_text import (
    select_content_lines,
    extract_pages,
    gaussian_smooth,
    page_texts,
    two_means_threshold,
)
from tests.llm.support import collect_by_id, prose
from tests.support import make_df, read_stored_rows

FIRST = prose(1, 6)
SECOND = prose(2, 4)
OTHER = prose(3, 9)
STORY = f"<h1>A title</h1><p>{FIRST}</p><p>Short.</p><h2>More</h2><p>{SECOND}</p><p>End.</p>"
STORY_BLOCKS = ["A title", FIRST, "Short.", "More", SECOND, "End."]
LINKS = "<ul>" + '<li><a href="/x">A section</a>' * 6 + "</ul>"
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav>
        <main><article>{STORY}</article><aside><p>{OTHER}</p></aside></main>
        <form><p>Sign up now</p></form><footer>{OTHER}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieNotice">{OTHER}</div>
        <div class="wrap with-sidebar"><div class="post">{STORY}</div>
        <div class="side-widget"><p>{OTHER}</p></div></div>
        <div class="site_footer">Imprint</div>""",
    "no hints": f"""<div><h1><a href="/">Site</a></h1>{LINKS}</div><div>Buy our things today</div>
        <div>{STORY}</div><div>{LINKS}</div><div><b>Site</b> <i>2024</i></div>""",
    "comments": f"""<article>{STORY}
        <section id="comments"><article><p>{OTHER}</p></article></section></article>
        <div class="comment-list"><article>{OTHER}</article></div>""",
    "interruptions": "<article>"
    + STORY.replace(
        "<h2>", f'<div class="ad">{OTHER}</div><p hidden>{OTHER}</p>{LINKS}<h2>'
    )
    + f'<script>"<p>{OTHER}"</script><noscript><p>Turn it on</p></noscript></article>',
    "page in a form": f"<form>{LINKS}<article>{STORY}</article><button>Send</button></form>",
    "layout table": f"<table><tr><td>{LINKS}Our partners<td>{STORY}<tr><td>Imprint</table>",
    "unclosed": f"<title>Site</title><nav>{LINKS}</nav><article>"
    + STORY.replace("</p>", "<b>"),
    "page in a form without an article": f"""<form><div id="header"><h1>Site</h1></div>
        <div>{STORY}</div><div id="footer">{SECOND}</div></form>""",
    "wrapper named after its sidebar": f"""<div class="content-sidebar-wrap"><div>{STORY}</div>
        <div class="sidebar"><p>{SECOND}</p></div></div><div>Imprint</div>""",
    "wrapped article with a header": '<div class="sidebar-right"><article>'
    + STORY.replace(
        "<h1>A title</h1>", "<header><h1>A title</h1><p>By someone</p></header>"
    ),
    "main with a header": "<main>"
    + STORY.replace("<h1>A title</h1>", "<header><h1>A title</h1></header>"),
    "long furniture without names": f"""<div class="a"><p>{SECOND}</p></div>{LINKS}
        <div><div class="b">{STORY}</div><div class="c"><p>{SECOND}</p></div></div>""",
    "comments without names": f"""<article>{STORY}
        <div><h3>2 Comments</h3><div><h4>Ann</h4><p>{OTHER}</p></div><p>{OTHER}</p></div>""",
    "lead apart from the body": "<div><div>"
    + STORY.replace("<p>Short.", "</div><div><p>Short.")
    + f"</div></div>{LINKS}<div>Imprint</div>",
    "parts of one class": '<div class="text">'
    + STORY.replace("<h2>", f'</div><div>{LINKS}</div><div class="text"><h2>'),
    "sections": "<section>" + STORY.replace("<h2>", "</section><section><h2>"),
    "unnamed furniture within main": f"""<main><p>{" | ".join(["<a href=/>Home</a>"] * 4)}</p>
        <div>{STORY}</div><div><p>Buy our things <a href="/x">today</a></p></div></main>""",
    "short furniture with unusual names": "<article>"
    + STORY.replace("<h2>", '<div class="share-this">Tell a friend</div><h2>'),
}


def extract_blocks(page):
    return [line.text for line in select_content_lines(parse_page_lines(page))]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_blocks(LAYOUTS[layout]) == STORY_BLOCKS


def test_excludes_long_comment_thread_after_article():
    thread = f"<div><p>{OTHER}</p></div>" * 20
    page = f"<div><h1>A title</h1>{f'<p>{OTHER}</p>' * 3}</div><div>{thread}</div>"
    assert extract_blocks(page) == ["A title", OTHER, OTHER, OTHER]


def test_keeps_body_after_long_headline_and_lead():
    page = (
        f"<div><h1>{FIRST}</h1><p>{FIRST}</p></div><div>{f'<p>{OTHER}</p>' * 2}</div>"
    )
    assert extract_blocks(page) == [FIRST, FIRST, OTHER, OTHER]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_article_in_plain_div_when_dense_teaser_has_semantic_tag(tag):
    assert (
        extract_blocks(f"<div>{STORY}</div><{tag}><p>{SECOND}</p></{tag}>")
        == STORY_BLOCKS
    )
    page = (
        f"<{tag}><h1>Next</h1><p>{FIRST}</p></{tag}><div>{f'<p>{OTHER}</p>' * 3}</div>"
    )
    assert extract_blocks(page)[-3:] == [OTHER] * 3


def test_keeps_article_section_titled_comments():
    page = "<article>" + STORY.replace("More", "Comments")
    assert extract_blocks(page) == [
        block.replace("More", "Comments") for block in STORY_BLOCKS
    ]


def test_keeps_article_elements_with_boilerplate_like_class_names():
    page = """<article><h2><a class="header" href="#use">Use</a></h2>
        <pre>run() <span class="hljs-comment"># once</span></pre>
        <table><tr class="header"><th>Size<tr><td>3</table><span class="share">Share</span>"""
    assert extract_blocks(page) == ["Use", "run() # once", "Size", "3"]
    assert (
        extract_blocks("<div>" + STORY.replace("<h2>", '<h2 class="section-header">'))
        == STORY_BLOCKS
    )


def test_keeps_article_text_with_boilerplate_keyword_in_class_or_id():
    page = f'<article class="post comments-open"><h2>Title</h2><p>{FIRST}</p></article>'
    assert extract_blocks(page) == ["Title", FIRST]
    page = f"""<article><h1>Title</h1><p>{FIRST}</p>
        <section id="related-work"><h2>Others</h2><p>{SECOND}</p></section>
        <section id="social-impact"><h2>Effects</h2><p>{OTHER}</p></section></article>"""
    assert extract_blocks(page) == ["Title", FIRST, "Others", SECOND, "Effects", OTHER]
    for class_name in ("share-price", "share"):
        page = f'<p>The <span class="{class_name}">42 dollar</span> quote'
        assert extract_blocks(page) == ["The 42 dollar quote"]


def test_keeps_table_cells_with_links():
    table = '<table><tr><td><a href="/fr">France</a></td><td>68</td></tr></table>'
    assert extract_blocks(f"<article>{STORY}{table}</article>") == [
        *STORY_BLOCKS,
        "France",
        "68",
    ]


def test_uses_smoothing_and_clustering_without_markup_hints(monkeypatch):
    page = f"""<div>{LINKS}</div><div><p>{SECOND}</p></div><div>{LINKS}</div>
        <div>{f"<p>{SECOND}</p>" * 5}</div><div>Imprint</div>"""
    assert extract_blocks(page) == [SECOND] * 5
    assert len(select_content_lines(parse_page_lines(page), sigma=0.01)) == 6
    monkeypatch.setattr(html_text, "two_means_threshold", lambda values: 1e-9)
    assert extract_blocks(page)[-1] == "Imprint"


def test_excludes_boilerplate_containing_h1():
    assert extract_blocks(f'<div id="masthead"><h1>Site</h1><p>{FIRST}</p></div>') == []
    assert extract_blocks(
        f"<aside><h1>About us</h1><p>{OTHER}</p></aside><p>{SECOND}"
    ) == [SECOND]


def test_decodes_entities_and_collapses_whitespace():
    page = """<article><header><h1> Fish &amp;\n chips </h1></header>
        <p>un<b>bro</b>ken <a href="/x">link</a><br>&lt;p&gt; &#233;&#x41;<!-- no --> &amp;lt;
        <ul><li>one<li>two</ul><table><tr><td>a<td>b</table><pre>x\n   y</pre>tail</article>"""
    expected = [
        "Fish & chips",
        "unbroken link <p> éA &lt;",
        "one",
        "two",
        "a",
        "b",
        "x y",
        "tail",
    ]
    assert extract_blocks(page) == expected


def test_random_markup_yields_subsequence_of_visible_blocks():
    tags = "div p h1 h2 li td form article main header section a b script".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += ['<div class="sidebar">', "Comments", "x", FIRST, OTHER]
    for seed in range(2_000):
        page = "".join(random.Random(seed).choices(fragments, k=40))
        visible_blocks = iter(line.text for line in parse_page_lines(page))
        assert all(block in visible_blocks for block in extract_blocks(page))


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(5, 7.0), 1.0) == pytest.approx(7)
    smoothed = gaussian_smooth(np.eye(15)[7], 1.0)
    assert smoothed[6] == pytest.approx(
        smoothed[7] * np.exp(-0.5)
    ) and smoothed.sum() == pytest.approx(1)
    assert two_means_threshold(np.array([0, 4, 30, 90, 110.0])) == 50
    assert two_means_threshold(np.array([8.0, 8.0])) < 8


def test_page_texts_extracts_article_from_every_page(spark, medium_dir):
    actual = collect_by_id(page_texts(spark, medium_dir), "page_id")
    pages = read_stored_rows(medium_dir, "pages")
    assert len(actual) == len(pages)
    for page in pages:
        parts = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1].split(
            "<p>"
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, texts))
        assert tuple(actual[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_extract_pages_handles_edge_cases(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>Imprint</footer>": "",
        "just text 😀": "just text 😀",
        "</div></p><![odd]><p>cut off <a hre": "cut off",
        "<div>" * 20_000 + "deep": "deep",
        "<p>big &#" + "9" * 5_000 + ";": "big �",
        f"<p>{FIRST}" * 5_000: "\n\n".join([FIRST] * 5_000),
        f"<div>{FIRST}</div><div>{FIRST}</div>": f"{FIRST}\n\n{FIRST}",
    }
    schema = "html string, page_id long, text int, n_chars string"
    actual = extract_pages(
        make_df(spark, schema, [(page,) for page in expected] * 2)
    ).collect()
    assert (
        list(map(tuple, actual))
        == [(None, text, len(text)) for text in expected.values()] * 2
    )
    assert extract_pages(make_df(spark, schema, [])).isEmpty()
