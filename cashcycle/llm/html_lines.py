"""Parse a page into lines (blocks of text) using the standard library's HTML parser.

No DOM tree is built. The parser keeps only a stack of open elements and implicitly closes those
whose end tags are optional in HTML.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SUBHEADINGS = HEADINGS - {"h1"}
# Block elements are either text blocks or layout containers.
_TEXT_BLOCKS = HEADINGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre
    summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINERS = frozenset(
    """article aside body center dialog div fieldset footer form header html main menu nav
    section""".split()
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is detected by tag, ARIA role, or a keyword in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search
    toolbar""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Neutral layout terms. A boilerplate keyword combined with any other word, as in related-work,
# only marks the element as suspected boilerplate.
_LAYOUT_WORDS = frozenset(
    """area bar block body bottom box button buttons container content global inner item items left
    links list main outer page panel post posts primary right secondary section side site slot top
    wrap wrapper""".split()
)
# Classes such as has-sidebar or tag-cookies describe the content and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")
_WORD = re.compile(r"\w")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class DomContext(NamedTuple):
    """The DOM context of a text node. Regions are numbered in document order; 0 is the page itself.

    ``depth`` is the number of open blocks, and ``furniture_depth`` is the depth of the innermost
    boilerplate block. ``look`` is the signature, if any, used to match similar containers.
    ``listing`` is the innermost list or table, and ``doubted`` is the innermost region of suspected
    boilerplate. ``is_aside`` is true inside an inline element labelled as boilerplate.
    """

    block: str = "body"
    region: int = 0
    container: int = 0
    article: int = 0
    main: int = 0
    furniture: frozenset[str] = frozenset()
    is_link: bool = False
    is_unseen: bool = False
    depth: int = 0
    furniture_depth: int = 0
    look: str = ""
    listing: int = 0
    doubted: int = 0
    is_aside: bool = False


class Line(NamedTuple):
    """A block's text, its link character count, and the number of tags since the previous line.

    ``shared_depth`` is the number of ancestor blocks shared with the previous line. ``n_links``
    counts the spans of link text, and ``is_plain`` is true if any word is outside a link.
    """

    text: str
    link_chars: int
    n_tags: int
    shared_depth: int
    place: DomContext
    n_links: int
    is_plain: bool


def parse_page_lines(html: str) -> list[Line]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    # Truncate numeric references to avoid Python's digit limit for int conversion. An eight-digit
    # code point is still out of range, so it decodes the same way.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    # close() would emit a truncated tag or comment as text.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [("", DomContext())]
        self._n_open = Counter()
        self._parts: list[tuple[str, DomContext]] = []
        self._n_tags = self._n_regions = self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS and not self._open[-1][1].is_unseen:
            self.end_line()
        if tag in _BLOCKS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (block := self._open[-1][1].block) == "p" or block in tags_to_close:
                self._close(block)
        self._n_tags += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append((tag, self._place_inside(tag, dict(attrs))))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        if tag in _BLOCKS and not self._open[-1][1].is_unseen:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        ctx = self._open[-1][1]
        if ctx.is_unseen or not self._parts and data.isspace():
            return
        self._parts.append((data, ctx))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as HTML does. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        parts, self._parts = self._parts, []
        # Drop inline boilerplate only when it fills the whole line, so sentences stay intact.
        if all(ctx.is_aside or data.isspace() for data, ctx in parts):
            return
        text = _WHITE_SPACE.sub(" ", "".join(data for data, _ in parts)).strip()
        link_lengths = [
            len(" ".join(data.split())) for data, ctx in parts if ctx.is_link
        ]
        is_plain = not link_lengths or any(
            _WORD.search(data) for data, ctx in parts if not ctx.is_link
        )
        layout = self._n_tags, self._shared_depth, parts[0][1]
        self.lines.append(
            Line(text, sum(link_lengths), *layout, len(link_lengths), is_plain)
        )
        self._n_tags, self._shared_depth = 0, parts[0][1].depth

    def _close(self, tag: str) -> None:
        closed = None
        while closed != tag:
            closed, _ = self._open.pop()
            self._n_open[closed] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1][1].depth)

    def _place_inside(self, tag: str, attributes: dict[str, str | None]) -> DomContext:
        parent = self._open[-1][1]
        block, region, container, article, main, labels, is_link, is_hidden, *_ = parent
        depth = parent.depth
        boilerplate_depth = parent.furniture_depth
        signature = parent.look
        list_region = parent.listing
        suspect_region = parent.doubted
        is_inline_boilerplate = parent.is_aside
        element_labels, is_suspect = _detect_boilerplate_names(tag, attributes)
        if element_labels:
            element_labels -= self._harmless_names(tag, parent)
        if tag in _BLOCKS:
            if block == "td":
                # Treat a table cell that contains blocks as a layout container.
                container = region
            self._n_regions += 1
            block = tag
            region = self._n_regions
            labels = labels | element_labels
            depth += 1
            if element_labels:
                boilerplate_depth = depth
            if is_suspect and tag not in ("article", "body", "html", "main"):
                suspect_region = region
            if tag in ("dl", "ol", "table", "ul"):
                list_region = region
            if tag in _CONTAINERS and tag not in ("html", "body"):
                container = region
                signature = attributes.get("class") or (tag if tag == "section" else "")
            if tag == "main" or attributes.get("role") == "main":
                main, labels = region, frozenset()
            if tag == "article":
                # Some sites wrap the whole page in a form.
                article = article or region
                labels = labels - {"form"}
        elif tag in _HIDDEN_TAGS:
            block, is_hidden = tag, True
        elif element_labels:
            is_inline_boilerplate = True
        is_hidden = is_hidden or "hidden" in attributes
        is_hidden = is_hidden or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_link = is_link or tag == "a" and "href" in attributes
        regions = (region, container, article, main)
        depths = (depth, boilerplate_depth)
        hints = signature, list_region, suspect_region, is_inline_boilerplate
        return DomContext(block, *regions, labels, is_link, is_hidden, *depths, *hints)

    def _harmless_names(self, tag: str, parent: DomContext) -> frozenset[str]:
        """Return boilerplate labels to ignore in context, e.g. code comments or table headers."""
        is_in_code = tag not in _BLOCKS and (
            self._n_open["pre"] or self._n_open["code"]
        )
        if is_in_code or tag in ("html", "body"):
            return _BOILERPLATE_WORDS | _BOILERPLATE_ROLES
        is_table_header = tag in ("thead", "tr", "th") and (
            parent.article or parent.main
        )
        is_section_heading = SUBHEADINGS & {tag, parent.block}
        return frozenset({"header"} if is_table_header or is_section_heading else ())


def _detect_boilerplate_names(
    tag: str, attributes: dict[str, str | None]
) -> tuple[frozenset[str], bool]:
    """Return an element's definite boilerplate labels and whether any class or id is ambiguous."""
    labels = _BOILERPLATE_TAGS & {tag} | _BOILERPLATE_ROLES & {attributes.get("role")}
    # Ignore heading ids, which are usually slugs of the heading text.
    element_id = None if tag in HEADINGS else attributes.get("id")
    is_suspect = False
    for name in f"{attributes.get('class') or ''} {element_id or ''}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS:
            labels |= words & _BOILERPLATE_WORDS
        elif words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            is_suspect = True
    return labels, is_suspect
