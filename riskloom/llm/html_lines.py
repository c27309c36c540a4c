"""Event-based parsing of HTML into lines of text with their tag counts."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Elements that can contain an article, and block-level elements that start a new line.
_CONTAINER_TAGS = {
    "article",
    "body",
    "center",
    "div",
    "form",
    "html",
    "main",
    "section",
    "td",
}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer"
        " header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
# Elements without an end tag, and those whose content is not rendered as text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _CONTAINER_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion"
    " footer gdpr header login masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo recommended related replies reply search share sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag)-\S*")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_FEED_CHUNK_CHARS = 2**16
# Python refuses to parse integers with thousands of digits. Such character references are U+FFFD.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


class Element:
    """An HTML element and the range of lines it spans."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None", start: int
    ):
        self.tag = tag
        self.parent = parent
        self.start = start
        self.end = start
        self.signature = tag, attributes.get("class")
        self.is_article = (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        self.is_main = tag == "main" or attributes.get("role") == "main"
        self.container = (
            self if parent is None or tag in _CONTAINER_TAGS else parent.container
        )
        self.landmark = (
            self if self.is_article or self.is_main else parent and parent.landmark
        )
        self.is_code = tag in ("code", "pre") or bool(parent and parent.is_code)

        # On these elements, class and id names describe topic or state rather than page role.
        use_names = not (
            self.is_code
            or self.is_main
            or tag in HEADING_TAGS
            or tag in ("html", "body")
        )
        names = " ".join(
            attributes.get(attr, "") for attr in ("class", "id", "role") if use_names
        )
        hints = {
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        }
        hints = (hints & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
        # Treat a nested article as a reader comment.
        is_reply = (
            tag == "article" and parent.landmark and parent.landmark.tag == "article"
        )
        self.is_header = hints == {"header"}
        self.is_furniture = bool(hints - {"header"} or is_reply)
        self.is_unseen = bool(
            (parent and parent.is_unseen)
            or tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            or (self.is_furniture and tag not in _BLOCK_TAGS)
        )


class Line(NamedTuple):
    """A text block, with its tag count since the previous line, link text length and element."""

    text: str
    tags: int
    link_chars: int
    element: Element


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines = []
        self.elements = [Element("", {}, None, 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._parts = []
        self._tags = 0
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._end({"p"}, _NON_CONTENT_TAGS)
            if not self._open[-1].is_unseen:
                self._end_line()
        element = Element(
            tag, {k: v or "" for k, v in attrs}, self._open[-1], len(self.lines)
        )
        self._tags += not element.is_unseen
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1
            self.elements.append(element)

    def handle_endtag(self, tag):
        self._tags += not self._open[-1].is_unseen
        # Closing an inline element does not close the blocks opened inside it.
        self._end(
            {tag},
            (
                set()
                if tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS or tag == "a"
                else _BLOCK_TAGS
            ),
        )

    def handle_data(self, data):
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        # The base class raises on an unrecognized "<![" section; browsers treat it as a comment.
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Drop truncated markup at the end of the page, as browsers do. The base class would parse
        # it as text, in quadratic time.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_from(0)

    def _end(self, tags: set[str], boundary_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in tags:
                    return self._end_from(depth)
                if self._open[depth].tag in boundary_tags:
                    return

    def _end_from(self, depth: int) -> None:
        closed_elements = self._open[depth:]
        if not depth or any(
            elem.tag in _BLOCK_TAGS and not elem.is_unseen for elem in closed_elements
        ):
            self._end_line()
        for element in closed_elements:
            element.end = len(self.lines)
            self._open_tags[element.tag] -= 1
        del self._open[depth:]

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, max(self._tags, 1), self._link_chars, self._open[-1])
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in document order. Accepts malformed HTML."""
    parser = _LineParser()
    html = _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
    for start in range(0, len(html), _FEED_CHUNK_CHARS):
        parser.feed(html[start : start + _FEED_CHUNK_CHARS])
    parser.close()
    return parser.lines, parser.elements
