"""Split HTML pages into text blocks annotated with their markup context."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by layout behavior.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _name_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table td th tr ul"""
)
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set("blockquote p pre")
_ITEM_TAGS = _name_set("caption dd dt figcaption li td th")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _name_set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video"""
)

#: Open elements that each start tag implicitly closes, in addition to ``<p>``.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles, and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget"""
)

# Full class names and ids that identify an article or its enclosing main content region.
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)([-_]?(body|content|text))?", re.IGNORECASE
)
_MAIN_NAME = re.compile(r"main|content|(main|page)[-_]?content", re.IGNORECASE)

#: Matches a heading that starts the comments section.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments|replies|commentaires|kommentare|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)

#: Class names with these prefixes describe layout or topic, not the element's purpose.
_MODIFIER_PREFIX = re.compile(r"(has|no|with|without|tag|category)[-_]", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

#: Python rejects very long integer strings. Truncated to eight digits, they are still out of range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Region(IntEnum):
    """The page region indicated by the enclosing markup, from least to most specific."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


class MarkupContext(NamedTuple):
    """The context that text inherits from its enclosing elements."""

    region: Region = Region.PAGE
    in_furniture: bool = False
    in_header: bool = False
    in_form: bool = False
    in_heading: bool = False
    in_link: bool = False
    is_unread: bool = False

    @property
    def is_title(self) -> bool:
        return self.in_heading and self.region > Region.PAGE

    @property
    def is_furniture(self) -> bool:
        """Whether the text is boilerplate. This includes article headers, except for the title."""
        return (
            self.in_furniture or self.in_form or (self.in_header and not self.is_title)
        )


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries, with its link density.

    Paragraphs and headings within the same element share a ``container``. An item is a list entry,
    table cell or caption.
    """

    text: str
    link_density: float
    place: MarkupContext
    is_paragraph: bool
    is_item: bool
    container: int


class _Element(NamedTuple):
    """An open element with its innermost block tag and container id, which may be its own."""

    tag: str
    place: MarkupContext
    block: str
    container: int


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, parsing malformed HTML on a best-effort basis."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", MarkupContext(), "", 0)]
        self._open_tags: Counter[str] = Counter()
        self._containers = count(1)
        self._pieces: list[str] = []
        self._linked: list[str] = []
        self._begun_in: _Element | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            while self._open[-1].block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open[-1].block)
            if not self._open[-1].place.is_unread:
                self.end_block()
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            _, outer, block, container = self._open[-1]
            if tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS:
                block = tag
                container = (
                    container if tag in _PARAGRAPH_TAGS else next(self._containers)
                )
            normalized_attrs = tuple(
                (name, None if name == "href" else value) for name, value in attrs
            )
            self._open.append(
                _Element(
                    tag, _derive_context(outer, tag, normalized_attrs), block, container
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS and not closed.place.is_unread:
                self.end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.place.is_unread:
            return
        self._pieces.append(data)
        if element.place.in_link:
            self._linked.append(data)
        if data.strip():
            self._begun_in, self._after_break = self._begun_in or element, False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` sections as comments, as browsers do. The base class fails on most."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Close the parser, dropping any unterminated tag or comment so it is not emitted as text."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()

    def end_block(self) -> None:
        if self._begun_in:
            _, context, block, container = self._begun_in
            text, link_text = (
                " ".join("".join(part).split()) for part in (self._pieces, self._linked)
            )
            density = len(link_text) / len(text)
            self.blocks.append(
                Block(
                    text,
                    density,
                    context,
                    block in _PARAGRAPH_TAGS,
                    block in _ITEM_TAGS,
                    container,
                )
            )
            if context.in_heading and _COMMENTS_HEADING.fullmatch(text):
                self.blocks.pop()
                parent = self._open.pop()
                self._open.append(
                    parent._replace(place=parent.place._replace(in_furniture=True))
                )
        self._pieces, self._linked, self._begun_in = [], [], None


@lru_cache(maxsize=1024)
def _derive_context(
    outer: MarkupContext, tag: str, attrs: tuple[tuple[str, str | None], ...]
) -> MarkupContext:
    """Derive an element's markup context from its parent context, tag and attributes."""
    attributes, changes = dict(attrs), {}
    role = (attributes.get("role") or "").lower()
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "itemprop")
    ).split()
    words = {
        word.lower()
        for name in names
        if tag not in ("html", "body") and not _MODIFIER_PREFIX.match(name)
        for word in _NAME_WORD.findall(name.rstrip("0123456789"))
    }
    if tag == "main" or role == "main":
        changes.update(in_furniture=False, in_header=False, in_form=False)
        changes["region"] = max(outer.region, Region.MAIN)
    elif (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        changes["in_furniture" if tag in _BLOCK_TAGS else "is_unread"] = True
    elif (
        tag == "article"
        or role == "article"
        or any(map(_ARTICLE_NAME.fullmatch, names))
    ):
        changes.update(region=Region.ARTICLE, in_form=False)
    elif any(map(_MAIN_NAME.fullmatch, names)):
        changes["region"] = max(outer.region, Region.MAIN)
    elif tag == "header" or "header" in words:
        changes["in_header"] = True

    if (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ):
        changes["is_unread"] = True
    elif tag == "form":
        changes["in_form"] = True
    elif tag in _HEADING_TAGS:
        changes["in_heading"] = True
    elif tag == "a" and "href" in attributes:
        changes["in_link"] = True
    return outer._replace(**changes)
