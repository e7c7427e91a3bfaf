"""Parse an HTML page into text blocks, each annotated with features of its enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that start and end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that structure part of an article but never act as its container.
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dl figure li ol p table tbody tr ul".split()
)
# Void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Inline elements that are removed from their block if they are marked as boilerplate.
_INLINE_TAGS = frozenset("a ins small span".split())
# Elements and ARIA roles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
# Words in class names and ids that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb"
    " breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion foot"
    " footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related replies reply respond share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
# Prefixes of class names that describe an element's layout or topic, as in "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Every alternative also accepts the end of input, so malformed markup is never scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
      | <[!?/][^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. After ``parse_blocks``, its flags include those inherited from ancestors.

    Attributes:
        box: The nearest block element: this one or an ancestor.
        holder: The nearest element, this one or an ancestor, that could be an article container.
        article, main: The outermost enclosing element with that tag or ARIA role.
        length, has_headline: The character count of all nested blocks, and whether one is ``h1``.
    """

    tag: str
    parent: Element | None = None
    box: Element | None = None
    holder: Element | None = None
    article: Element | None = None
    main: Element | None = None
    classes: str = ""
    link: bool = False
    unseen: bool = False
    furniture: bool = False
    header: bool = False
    length: int = 0
    has_headline: bool = False


@dataclass
class Block:
    """Text between two block boundaries, with whitespace collapsed and HTML entities decoded."""

    text: str
    link_density: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible, non-empty blocks in document order. Accepts any string."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["rest"])
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self._current = Element("")
        self._current.box = self._current.holder = self._current
        self._open_tags: Counter[str] = Counter()
        self._elements: list[Element] = []
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._link_length = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if self._current.unseen:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._parts.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._current.link:
            self._link_length += len(" ".join(text.split()))

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag in _BLOCK_TAGS:
            while (
                block_tag := self._current.box.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(block_tag)
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self.close(tag)
        if (
            tag not in _VOID_TAGS
            and not raw_attrs.endswith(('"/', "'/", " /"))
            and raw_attrs != "/"
        ):
            self._current = _create_child_element(self._current, tag, raw_attrs)
            self._elements.append(self._current)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            element = self._current
            if element.box is element and tag not in _BLOCK_TAGS and not element.unseen:
                return
            self._current = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def finish(self) -> list[Block]:
        self._end_block()
        for element in reversed(self._elements):
            element.parent.length += element.length
            element.parent.has_headline |= element.has_headline
        page_length = sum(len(block.text) for block in self._blocks)
        for element in self._elements:
            use_own_flags = not _is_content_wrapper(element, page_length)
            element.furniture = element.parent.furniture or (
                use_own_flags and element.furniture
            )
            element.header = element.parent.header or (use_own_flags and element.header)
        return self._blocks

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._blocks.append(
                Block(text, self._link_length / len(text), self._current.box)
            )
            self._current.box.length += len(text)
        self._parts, self._link_length, self._after_break = [], 0, False


def _create_child_element(parent: Element, tag: str, raw_attrs: str) -> Element:
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    role = attributes.get("role", "").lower()
    markers = (
        _extract_attribute_words(attributes) & _BOILERPLATE_KEYWORDS
        | {tag} & _BOILERPLATE_TAGS
    )

    element = Element(
        tag, parent, parent.box, parent.holder, parent.article, parent.main
    )
    element.classes = attributes.get("class", "")
    element.link = parent.link or (tag == "a" and "href" in attributes)
    element.header = markers == {"header"}
    element.furniture = bool(markers - {"header"}) or role in _BOILERPLATE_ROLES
    if tag in _BLOCK_TAGS:
        element.box = element
    if tag not in _TEXT_STRUCTURE_TAGS:
        element.holder = element
    if "article" in (tag, role):
        # Per the HTML standard, a nested article is a comment on the outer one.
        element.furniture |= parent.article is not None
        element.article = parent.article or element
    if "main" in (tag, role):
        element.main = parent.main or element
    element.has_headline = tag == "h1"
    element.unseen = (
        parent.unseen
        or tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        or (element.furniture and tag in _INLINE_TAGS and element.box.tag != "pre")
    )
    return element


def _is_content_wrapper(element: Element, page_length: int) -> bool:
    """Return whether an element wraps the main content, even if it is marked as boilerplate."""
    if element.tag in ("html", "body") or element.main is element:
        return True
    return (
        element.has_headline
        and element.tag != "header"
        and 2 * element.length > page_length
    )


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    attribute_words: set[str] = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if _QUALIFIERS.isdisjoint(words):
            attribute_words.update(words)
    return attribute_words
