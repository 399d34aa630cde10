"""Parse an HTML page into visible text blocks and classify them using the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr legend li ol p pre"
    " summary ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center details div fieldset figure hgroup main section table td th tr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog"
    " discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo recommended related replies reply share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Page(NamedTuple):
    """A page's visible text ``blocks``. The other fields refer to them by index.

    ``eligible`` lists the blocks that the markup does not rule out as main text. If ``marked`` is
    true, they all belong to one ``<article>`` element. Otherwise, the ``headline`` and the block
    ranges in ``containers`` help locate the article.
    """

    blocks: list[str]
    eligible: list[int]
    marked: bool
    headline: int | None
    containers: list[tuple[int, int]]


@dataclass
class _Element:
    tag: str
    first: int
    end: int = 0
    unseen: bool = False
    furniture: bool = False
    in_article: bool = False

    @property
    def span(self) -> range:
        return range(self.first, self.end)


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into blocks, decoding entities and collapsing whitespace."""
    parser = _PageParser()
    # The standard library parser raises on unknown marked sections; browsers skip them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    blocks = parser.blocks
    elements = [elem for elem in parser.elements if elem.end > elem.first]
    headlines = {elem.first for elem in elements if elem.tag == "h1"}
    content = {
        i for i, link_heavy in enumerate(parser.mostly_links) if not link_heavy
    } | headlines
    candidates, boilerplate = _split_boilerplate(
        elements, _ElementScorer(blocks, content, headlines)
    )
    for element in boilerplate:
        content -= (
            set(element.span) - headlines if element.in_article else set(element.span)
        )

    scorer = _ElementScorer(blocks, content, headlines)
    articles = [
        elem for elem in candidates if elem.tag == "article" and scorer.stands_out(elem)
    ]
    main_elements = [elem for elem in candidates if elem.tag == "main"]
    root = max(
        articles or main_elements,
        key=scorer.weigh,
        default=_Element("", 0, len(blocks)),
    )
    eligible = [index for index in root.span if index in content]
    if articles:
        return Page(blocks, eligible, True, None, [])
    headline = next((index for index in eligible if index in headlines), None)
    containers = {
        (elem.first, elem.end) for elem in candidates if elem.tag in _CONTAINER_TAGS
    }
    return Page(blocks, eligible, False, headline, sorted(containers))


class _ElementScorer:
    """Scores elements by their text, counting only blocks whose index is in ``content``."""

    def __init__(
        self, blocks: list[str], content: set[int], headlines: set[int]
    ) -> None:
        self._sizes = [
            0,
            *accumulate(len(text) * (i in content) for i, text in enumerate(blocks)),
        ]
        self._titles = [
            0,
            *accumulate(i in content and i in headlines for i in range(len(blocks))),
        ]

    def weigh(self, element: _Element) -> tuple[bool, float]:
        """Return whether the element contains a headline, and its fraction of the content text."""
        start, end = element.first, element.end
        text_fraction = (self._sizes[end] - self._sizes[start]) / max(
            self._sizes[-1], 1
        )
        return self._titles[end] > self._titles[start], text_fraction

    def stands_out(self, element: _Element) -> bool:
        has_headline, text_fraction = self.weigh(element)
        return has_headline or text_fraction > 0.5

    def wraps_page(self, element: _Element) -> bool:
        has_headline, text_fraction = self.weigh(element)
        return has_headline and text_fraction > 0.5


def _split_boilerplate(
    elements: list[_Element], scorer: _ElementScorer
) -> tuple[list[_Element], list[_Element]]:
    """Return the elements outside any boilerplate, and the outermost boilerplate elements.

    A form or an element named like ``has-sidebar`` is not boilerplate if it wraps the whole page.
    """
    candidates, boilerplate = [], []
    for element in elements:
        if boilerplate and element.first < boilerplate[-1].end:
            continue
        may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        is_boilerplate = element.furniture and not (
            may_wrap and scorer.wraps_page(element)
        )
        (boilerplate if is_boilerplate else candidates).append(element)
    return candidates, boilerplate


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.mostly_links: list[bool] = []
        self.elements: list[_Element] = []
        self._open = [_Element("", 0)]
        self._open_blocks = [""]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                self._open_blocks[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                and tag != "br"
            ):
                self.handle_endtag(self._open_blocks[-1])
            self._end_block()
        if tag in _VOID_TAGS:
            return
        element = _Element(
            tag, len(self.blocks), in_article=self._open_tags["article"] > 0
        )
        element.unseen = self._open[-1].unseen or tag in _INVISIBLE_TAGS
        # Treat a nested <article> as a comment on its parent, and therefore as boilerplate.
        element.furniture = tag in _BOILERPLATE_TAGS or (
            tag == "article" and element.in_article
        )
        if attrs and tag not in ("html", "body", "main"):
            _read_attributes(element, attrs)
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            self._open_blocks.append(tag)
        else:
            element.unseen |= element.furniture
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and self._close_element() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._close_element()

    def _close_element(self) -> str:
        element = self._open.pop()
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._open_blocks.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(text)
            is_prose = self._open_blocks[-1] in ("p", "h2", "h3", "h4")
            self.mostly_links.append(self._linked > 0.6 * len(text) and not is_prose)
        self._parts, self._linked = [], 0


def _read_attributes(
    element: _Element, attributes: list[tuple[str, str | None]]
) -> None:
    for name, value in attributes:
        if name in ("class", "id", "role"):
            words = map(str.lower, _NAME_WORD_PATTERN.findall(value or ""))
            element.furniture |= not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            element.unseen = True
