"""Parse a web page into text blocks and the tree of elements that enclose them."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Tags that appear within a line of text. Every other tag ends a block.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q
    rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)

# Tags without content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Media and control tags, which can appear inside a paragraph without closing it.
EMBEDDED_TAGS = frozenset(
    "audio button canvas iframe input label noscript object select svg template video".split()
)

# Tags and roles whose content is never part of an article.
BOILERPLATE_TAGS = EMBEDDED_TAGS | {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)

# Words in a class or id that suggest boilerplate. They can also appear on article wrappers.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disclaimer foot footer gdpr login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)

# Generic words that only describe the container type, as in "share-buttons" or "related-posts".
CONTAINER_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form icons inner
    item items left link links list message panel posts right section slot stories text thread tools
    top unit wrap wrapper""".split()
)

# Prefixes of classes that describe layout state, such as "has-sidebar", rather than content.
STATE_WORDS = frozenset("has is no with without".split())

# Combined with "header", these words indicate an article header rather than the site header.
ARTICLE_WORDS = frozenset("article content entry post story".split())

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags for body text, as opposed to the containers that hold it.
PROSE_TAGS = HEADING_TAGS | frozenset(
    """blockquote caption dd dl dt figcaption figure li ol p pre table tbody td th thead tr
    ul""".split()
)

# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# HTML tokenizer. Only tags and text are used; scripts, styles, titles and comments are skipped.
_TOKEN = re.compile(
    r"""  <(script|style|textarea|title)[\s/>] .*? (?:</\1[^>]*>|\Z)
        | <!-- .*? (?:-->|\Z)
        | <[!?] [^>]* >?
        | <(/?) ([a-z][^\s/>]*) ((?: [^=>]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?
        | ([^<]+|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"(?i)\b(?:class|hidden|id|itemprop|role|style)\b")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that encloses the text blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None"
    first: int
    end: int = 0
    # The class and id attribute values.
    names: str = ""
    # Definite boilerplate, never part of an article. Inherited by all descendants.
    is_furniture: bool = False
    # Treated as boilerplate unless it contains the article.
    is_suspect: bool = False
    # Has a boilerplate word in a class or id about something else, such as "side-effects".
    is_doubtful: bool = False
    # Explicitly marked up as the page's article or main content.
    is_declared: bool = False
    # Hash of the subtree's tags and text. Attributes are excluded because they vary across pages.
    subtree: int = 0
    content: list[str] = field(default_factory=list)
    # ``path`` hashes the tags and names from the root to this element. ``layout`` is a negated hash
    # of all such paths in the subtree, so it is stable when menu entries or ad text change.
    path: int = 0
    layout: int = 0
    inner_layouts: set[int] = field(default_factory=set)


@dataclass(slots=True)
class TextBlock:
    """Text between two block-level tags, with whitespace collapsed to single spaces."""

    text: str
    link_chars: int
    element: Element


class Outline:
    """A page's text ``blocks`` and its non-empty or main-content ``elements``, in post-order.

    Unmatched end tags are ignored and missing ones are inferred, so any input can be parsed.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[TextBlock] = []
        self.elements: list[Element] = []
        self._current = Element("", None, 0)
        # Stack of open tags and their elements. The element is None for inline tags.
        self._open: list[tuple[str, Element | None]] = [("", self._current)]
        self._n_open = defaultdict(int, {"": 1})
        self._pending: list[str] = []
        self._link_chars = 0
        # Stack depth of the open inline boilerplate tag whose text is being skipped, if any.
        self._muted_at: int | None = None
        for _, slash, tag, attributes, text in _TOKEN.findall(html):
            if text:
                self._add_text(unescape(text))
            elif tag:
                if not slash:
                    self._start_tag(tag.lower(), _parse_attributes(attributes))
                if slash or f" {attributes}".endswith((" /", '"/', "'/")):
                    self._end_tag(tag.lower())
        self._end_tag("")

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._pending.append(" ")
        elif tag not in INLINE_TAGS:
            self._end_block()
            self._imply_ends(tag)
        if tag in VOID_TAGS:
            return
        if tag == "a" and self._n_open["a"]:
            self._end_tag("a")
        element = None
        if tag not in INLINE_TAGS:
            element = self._current = self._describe(tag, attributes)
        elif attributes and self._muted_at is None:
            inline = self._describe(tag, attributes)
            if inline.is_furniture != self._current.is_furniture or inline.is_suspect:
                self._muted_at = len(self._open)
        self._open.append((tag, element))
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag == "p":
            self._end_block()
        if not self._n_open[tag] or tag in ("body", "html"):
            return
        if tag in INLINE_TAGS and self._open[-1][1] is not None:
            # An inline tag that is closed inside a later block does not end that block.
            self._n_open[tag] = 0
            return
        while self._end_innermost() != tag:
            pass

    def _add_text(self, text: str) -> None:
        if self._muted_at is None:
            self._pending.append(text)
            if self._n_open["a"]:
                self._link_chars += len(text.strip())

    def _describe(self, tag: str, attributes: dict[str, str]) -> Element:
        element = Element(tag, self._current, len(self.blocks))
        words = {tag}
        primary_words = {tag}
        element.is_furniture = self._current.is_furniture or tag in BOILERPLATE_TAGS
        element.is_declared = tag in ("article", "main")
        if attributes:
            role = attributes.get("role")
            style = attributes.get("style", "")
            element.names = (
                f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
            )
            for name in element.names.split():
                name_words = [word.lower() for word in _NAME_WORD.findall(name)]
                if name_words and name_words[0] not in STATE_WORDS:
                    words.update(name_words)
                    primary_words.update(
                        [word for word in name_words if word not in CONTAINER_WORDS][
                            -1:
                        ]
                    )
            is_hidden = (
                "hidden" in attributes or _HIDDEN_STYLE.search(style) is not None
            )
            element.is_furniture |= is_hidden or role in BOILERPLATE_ROLES
            element.is_declared |= role in ("article", "main")
            element.is_declared |= attributes.get("itemprop") == "articleBody"
        if not (
            self._n_open["pre"]
            or self._n_open["code"]
            or tag in ("html", "body", "main")
        ):
            has_article_context = self._n_open["article"] or words & ARTICLE_WORDS
            is_site_header = "header" in words and not has_article_context
            element.is_suspect = (
                tag == "form"
                or is_site_header
                or bool(primary_words & BOILERPLATE_WORDS)
            )
            element.is_doubtful = not (
                element.is_suspect or words.isdisjoint(BOILERPLATE_WORDS)
            )
        element.path = _hash(str(self._current.path), *sorted(words))
        return element

    def _imply_ends(self, tag: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            self._current.tag == "p" and tag not in EMBEDDED_TAGS
        ) or self._current.tag in tags_to_close:
            self._end_innermost()

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(TextBlock(text, self._link_chars, self._current))
                self._current.content.append(text)
            self._pending, self._link_chars = [], 0

    def _end_innermost(self) -> str:
        tag, element = self._open.pop()
        self._n_open[tag] = max(0, self._n_open[tag] - 1)
        if self._muted_at == len(self._open):
            self._muted_at = None
        if element is not None:
            self._end_block()
            self._current, element.end = element.parent or element, len(self.blocks)
            if element.content or element.is_declared:
                element.subtree = _hash(tag, *element.content)
                element.layout = -_hash(
                    str([element.path, *sorted(element.inner_layouts)])
                )
                self._current.content.append(str(element.subtree))
                self._current.inner_layouts.add(element.layout)
                self.elements.append(element)
        return tag


def _hash(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(parts).encode(errors="replace")) >> 1


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, returning an empty dict if none are relevant to classification."""
    if not (text and _RELEVANT_ATTRIBUTE.search(text)):
        return {}
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }
